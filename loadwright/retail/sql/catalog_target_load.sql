WITH batch AS (SELECT * FROM till_lines WHERE modified_at >= TIMESTAMP '2024-02-26'),
seen (run_no, name, store_id, _load_timestamp, quantity) AS (
    SELECT 1, 'stg_till_lines', store_id, _load_timestamp, quantity
    FROM stg_till_lines ANTI JOIN batch USING (store_id, receipt_no, line_no)
    UNION ALL
    SELECT 1, 'stg_till_lines', store_id, TIMESTAMP '2024-03-02 06:00:00', quantity FROM batch
    UNION ALL
    SELECT 1, 'stg_stock_moves', store_id, _load_timestamp, quantity FROM stg_stock_moves
    UNION ALL
    SELECT 1, 'stg_stock_moves', store_id, TIMESTAMP '2024-03-02 06:00:00', quantity
    FROM stock_moves WHERE moved_at >= TIMESTAMP '2024-02-26'
    UNION ALL
    SELECT 2, 'stg_till_lines', store_id, TIMESTAMP '2024-03-03 06:00:00', quantity FROM till_lines
    UNION ALL
    SELECT 2, 'stg_stock_moves', store_id, TIMESTAMP '2024-03-03 06:00:00', quantity
    FROM stock_moves
)
SELECT run_no, 'LAKE_PROD.staging.' || name AS target, store_id, _load_timestamp,
    count(*) AS n_rows, sum(quantity)::BIGINT AS total_quantity
FROM seen
GROUP BY ALL
