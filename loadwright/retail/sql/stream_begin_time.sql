WITH runs AS (
    SELECT *,
        max(started_on) FILTER (state = 'SUCCEEDED') OVER (PARTITION BY job_name) AS last_success
    FROM job_runs
)
SELECT job_name,
    coalesce(strftime(max(last_success), '%Y-%m-%d %H:%M:%S'), '2024-01-01 00:00:00') AS begin_time,
    count(*) FILTER (
        state IN ('FAILED', 'ERROR', 'TIMEOUT', 'STOPPED')
            AND (last_success IS NULL OR started_on > last_success)
    ) AS failures_since,
    last(state ORDER BY started_on, run_id) AS last_state, count(*) AS n_runs
FROM runs
GROUP BY job_name
