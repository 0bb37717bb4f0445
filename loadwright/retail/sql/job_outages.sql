WITH finished AS (
    SELECT *,
        count(*) FILTER (state = 'SUCCEEDED')
            OVER (PARTITION BY job_name ORDER BY started_on, run_id) AS successes
    FROM job_runs
    WHERE state = 'SUCCEEDED' OR state IN ('FAILED', 'ERROR', 'TIMEOUT', 'STOPPED')
),
wins AS (SELECT job_name, successes, started_on FROM finished WHERE state = 'SUCCEEDED'),
outages AS (
    SELECT job_name, successes, first(run_id ORDER BY started_on, run_id) AS first_run_id,
        min(started_on) AS began_on, count(*) AS n_failures
    FROM finished
    WHERE state <> 'SUCCEEDED'
    GROUP BY ALL
)
SELECT o.job_name, first_run_id, began_on, n_failures,
    b.started_on AS last_success_on, a.started_on AS recovered_on
FROM outages o
LEFT JOIN wins b ON b.job_name = o.job_name AND b.successes = o.successes
LEFT JOIN wins a ON a.job_name = o.job_name AND a.successes = o.successes + 1
