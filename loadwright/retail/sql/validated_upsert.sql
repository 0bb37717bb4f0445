WITH batch AS (
    SELECT *, TIMESTAMP '2024-03-02 06:00:00' AS _load_timestamp,
        CASE
            WHEN store_id IS NULL OR receipt_no IS NULL OR line_no IS NULL THEN 'null_key'
            WHEN count(*) OVER (PARTITION BY store_id, receipt_no, line_no) > 1 THEN 'repeated_key'
            WHEN modified_at > TIMESTAMP '2024-03-02 06:00:00' THEN 'future_change'
            WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
                THEN 'unknown_product'
        END AS reason
    FROM till_lines
    WHERE modified_at >= TIMESTAMP '2024-02-26'
)
SELECT *, NULL::VARCHAR AS reason FROM stg_till_lines
ANTI JOIN (FROM batch WHERE reason IS NULL) USING (store_id, receipt_no, line_no)
UNION ALL
SELECT * FROM batch
