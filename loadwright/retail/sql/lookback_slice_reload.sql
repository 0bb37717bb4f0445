WITH batch AS (
    SELECT *, TIMESTAMP '2024-03-02 06:00:00' AS _load_timestamp
    FROM till_lines
    WHERE business_date >= DATE '2024-02-17'
)
SELECT * FROM stg_till_lines t
WHERE NOT EXISTS (
    SELECT 1 FROM batch b
    WHERE b.store_id = t.store_id AND b.business_date = t.business_date
)
UNION ALL
SELECT * FROM batch
