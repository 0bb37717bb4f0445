WITH batch AS (SELECT * FROM till_lines WHERE modified_at >= TIMESTAMP '2024-02-26'),
keys AS (
    SELECT DISTINCT store_id, receipt_no, line_no FROM batch
    WHERE store_id IS NOT NULL AND receipt_no IS NOT NULL AND line_no IS NOT NULL
),
facts AS (
    SELECT store_id, 'before' AS fact FROM stg_till_lines
    UNION ALL
    SELECT store_id, 'batch' FROM batch
    UNION ALL
    SELECT store_id, 'null'
    FROM batch WHERE store_id IS NULL OR receipt_no IS NULL OR line_no IS NULL
    UNION ALL
    SELECT store_id, 'matched' FROM keys
    SEMI JOIN stg_till_lines USING (store_id, receipt_no, line_no)
    UNION ALL
    SELECT store_id, 'new' FROM keys ANTI JOIN stg_till_lines USING (store_id, receipt_no, line_no)
    UNION ALL
    SELECT store_id, 'deleted' FROM stg_till_lines
    SEMI JOIN keys USING (store_id, receipt_no, line_no)
)
SELECT store_id,
    count(*) FILTER (fact = 'before') AS rows_before,
    count(*) FILTER (fact = 'batch') AS batch_rows,
    count(*) FILTER (fact = 'null') AS null_key_rows,
    count(*) FILTER (fact = 'matched') AS matched_keys,
    count(*) FILTER (fact = 'new') AS new_keys,
    count(*) FILTER (fact = 'deleted') AS deleted_rows,
    rows_before - deleted_rows + batch_rows AS rows_after
FROM facts
GROUP BY store_id
