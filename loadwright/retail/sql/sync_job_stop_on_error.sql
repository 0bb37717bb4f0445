-- Spells out the retail-legacy manifest, whose fourth entry names a column that is gone.
WITH begin_time AS (
    SELECT coalesce(date_trunc('second', max(started_on)), TIMESTAMP '2024-01-01') AS t
    FROM job_runs
    WHERE job_name = 'retail-legacy-prod' AND state = 'SUCCEEDED'
),
outcomes (entry_no, target_tname, status, target_rows) AS (
    SELECT 1, 'old_stock_moves', 'loaded', count(*)
    FROM stock_moves WHERE posted_at >= (SELECT t FROM begin_time)
    UNION ALL SELECT 2, 'old_products', 'skipped', NULL
    UNION ALL SELECT 3, 'old_till_lines', 'loaded', count(*)
    FROM till_lines WHERE business_date >= DATE '2024-02-28'
    UNION ALL SELECT 4, 'old_shipments', 'failed', NULL
    UNION ALL SELECT 5, 'old_catalog', 'not_run', NULL
)
SELECT *, 'FAILED' AS run_state, (SELECT t FROM begin_time) AS next_begin_time FROM outcomes
