WITH batch AS (
    SELECT *, TIMESTAMP '2024-03-02 06:00:00' AS _load_timestamp
    FROM till_lines
    WHERE modified_at >= TIMESTAMP '2024-02-26'
)
SELECT * FROM stg_till_lines t
WHERE NOT EXISTS (
    SELECT 1 FROM batch b
    WHERE b.store_id = t.store_id AND b.receipt_no = t.receipt_no AND b.line_no = t.line_no
)
UNION ALL
SELECT * FROM batch
