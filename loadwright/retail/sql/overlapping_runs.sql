WITH runs AS (
    SELECT run_id, job_name, started_on,
        coalesce(completed_on, TIMESTAMP '2024-03-02 06:00:00') AS ended_on
    FROM job_runs
    WHERE ended_on > started_on
)
SELECT r.run_id, r.job_name, r.started_on, count(*) AS n_overlaps,
    count(*) FILTER (o.started_on <= r.started_on) AS active_at_start
FROM runs r
JOIN runs o ON o.job_name = r.job_name AND o.run_id <> r.run_id
    AND o.started_on < r.ended_on AND r.started_on < o.ended_on
GROUP BY ALL
