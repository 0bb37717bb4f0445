WITH jobs AS (
    SELECT job_name, count(*) AS n_runs,
        count(*) FILTER (state = 'SUCCEEDED') AS n_succeeded,
        count(*) FILTER (state IN ('FAILED', 'ERROR', 'TIMEOUT', 'STOPPED')) AS n_failed,
        list_sort(
            list((epoch_us(completed_on) - epoch_us(started_on)) / 1e6)
                FILTER (state = 'SUCCEEDED' AND completed_on >= started_on)
        ) AS seconds,
        last(state ORDER BY started_on, run_id) AS last_state,
        max(started_on) AS last_started_on
    FROM job_runs
    GROUP BY job_name
)
SELECT job_name, n_runs, n_succeeded, n_failed,
    n_succeeded / nullif(n_succeeded + n_failed, 0) AS success_rate,
    seconds[(len(seconds) + 1) // 2] AS median_seconds,
    seconds[(95 * len(seconds) + 99) // 100] AS p95_seconds,
    last_state, last_started_on
FROM jobs
