WITH begin_time AS (
    SELECT coalesce(date_trunc('second', max(started_on)), TIMESTAMP '2024-01-01') AS t
    FROM job_runs
    WHERE job_name = 'retail-core-prod' AND state = 'SUCCEEDED'
)
SELECT * FROM stg_stock_moves
UNION ALL
SELECT *, TIMESTAMP '2024-03-02 06:00:00' FROM stock_moves
WHERE moved_at >= (SELECT t FROM begin_time)
