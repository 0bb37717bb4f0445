-- Spells out the retail-core manifest. Each run's batch lies within the first run's, so a keyed
-- target only grows by the null-keyed rows that are loaded again.
WITH begin_time AS (
    SELECT coalesce(date_trunc('second', max(started_on)), TIMESTAMP '2024-01-01') AS t
    FROM job_runs
    WHERE job_name = 'retail-core-prod' AND state = 'SUCCEEDED'
),
runs (run_no, begins, looks_back_to) AS (
    SELECT 1, t, TIMESTAMP '2024-02-26' FROM begin_time
    UNION ALL SELECT 2, t, TIMESTAMP '2024-02-26' FROM begin_time
    UNION ALL SELECT 3, TIMESTAMP '2024-03-02 07:00:00', TIMESTAMP '2024-02-27'
),
shipment_batches AS (SELECT * FROM runs JOIN shipments ON updated_at >= begins),
move_batches AS (SELECT * FROM runs JOIN stock_moves ON moved_at >= begins),
till_batches AS (
    SELECT *, store_id + receipt_no + line_no IS NULL AS null_key
    FROM runs JOIN till_lines ON modified_at >= looks_back_to
),
till_kept AS (
    SELECT count(*) AS n FROM stg_till_lines
    ANTI JOIN till_batches USING (store_id, receipt_no, line_no)
)
SELECT run_no, 1 AS entry_no, NULL::TIMESTAMP AS start_point,
    (SELECT count(*) FROM products) AS rows_loaded, (SELECT count(*) FROM products) AS target_rows
FROM runs
UNION ALL
SELECT run_no, 2, begins,
    (SELECT count(*) FROM shipment_batches b WHERE b.run_no = r.run_no),
    (SELECT count(*) FROM stg_shipments ANTI JOIN shipment_batches USING (shipment_id))
        + (SELECT count(*) FROM shipment_batches WHERE run_no = 1)
FROM runs r
UNION ALL
SELECT run_no, 4, looks_back_to,
    (SELECT count(*) FROM till_batches b WHERE b.run_no = r.run_no),
    (SELECT n FROM till_kept)
        + (SELECT count(*) FROM till_batches b WHERE b.run_no = 1 AND NOT null_key)
        + (SELECT count(*) FROM till_batches b WHERE b.run_no <= r.run_no AND null_key)
        + (
            -- The third run drops the lines of its keys that changed on the day it has left behind.
            SELECT -count(*) FROM till_batches b
            SEMI JOIN (FROM till_batches WHERE run_no = 3) USING (store_id, receipt_no, line_no)
            WHERE r.run_no = 3 AND b.run_no = 1 AND b.modified_at < TIMESTAMP '2024-02-27'
        )
FROM runs r
UNION ALL
SELECT run_no, 5, begins,
    (SELECT count(*) FROM move_batches b WHERE b.run_no = r.run_no),
    (SELECT count(*) FROM stg_stock_moves)
        + (SELECT count(*) FROM move_batches b WHERE b.run_no <= r.run_no)
FROM runs r
