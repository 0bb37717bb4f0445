WITH batch AS (
    SELECT *, TIMESTAMP '2024-03-02 06:00:00' AS _load_timestamp FROM till_lines
    WHERE modified_at >= TIMESTAMP '2024-02-26'
),
target AS (
    SELECT * FROM stg_till_lines ANTI JOIN batch USING (store_id, receipt_no, line_no)
    UNION ALL
    SELECT * FROM batch
)
SELECT store_id,
    count(*) FILTER (_load_timestamp = TIMESTAMP '2024-03-02 06:00:00') AS loaded_rows,
    count(*) FILTER (_load_timestamp <> TIMESTAMP '2024-03-02 06:00:00') AS kept_rows,
    count(*) FILTER (store_id IS NULL OR receipt_no IS NULL OR line_no IS NULL) AS null_key_rows,
    sum(amount)::DECIMAL(22, 2) AS total_amount
FROM target
GROUP BY store_id
