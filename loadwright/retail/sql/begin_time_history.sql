WITH resolved AS (
    SELECT *, (
        SELECT max(o.started_on) FROM job_runs o
        WHERE o.job_name = r.job_name AND o.run_id <> r.run_id AND o.state = 'SUCCEEDED'
            AND o.completed_on <= r.started_on
    ) AS previous
    FROM job_runs r
)
SELECT run_id, job_name,
    CASE
        WHEN incremental_date <> 'N' THEN 'override'
        WHEN previous IS NOT NULL THEN 'previous_run'
        ELSE 'default'
    END AS basis,
    CASE
        WHEN incremental_date <> 'N' THEN incremental_date
        ELSE coalesce(strftime(previous, '%Y-%m-%d %H:%M:%S'), '2024-01-01 00:00:00')
    END AS begin_time
FROM resolved
