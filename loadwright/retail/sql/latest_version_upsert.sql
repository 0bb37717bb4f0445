WITH winners AS (
    SELECT DISTINCT * FROM till_lines
    WHERE modified_at >= TIMESTAMP '2024-02-26'
        AND store_id IS NOT NULL AND receipt_no IS NOT NULL AND line_no IS NOT NULL
    QUALIFY rank() OVER (
        PARTITION BY store_id, receipt_no, line_no
        ORDER BY modified_at DESC, received_at DESC NULLS LAST
    ) = 1
),
accepted AS (
    SELECT *, TIMESTAMP '2024-03-02 06:00:00' AS _load_timestamp FROM winners b
    WHERE NOT EXISTS (
        SELECT 1 FROM stg_till_lines t
        WHERE b.store_id = t.store_id AND b.receipt_no = t.receipt_no AND b.line_no = t.line_no
            AND t.modified_at > b.modified_at
    )
)
SELECT * FROM stg_till_lines ANTI JOIN accepted USING (store_id, receipt_no, line_no)
UNION ALL
SELECT * FROM accepted
