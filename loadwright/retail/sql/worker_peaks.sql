WITH runs AS (
    SELECT *, coalesce(completed_on, TIMESTAMP '2024-03-02 06:00:00') AS ended
    FROM job_runs
    WHERE ended > started_on AND workers > 0
),
moments AS (
    SELECT environment, started_on AS moment FROM runs
    UNION
    SELECT environment, unnest(generate_series(started_on::DATE, ended::DATE, INTERVAL 1 DAY))
    FROM runs
),
levels AS (
    SELECT m.environment, moment, sum(workers)::BIGINT AS in_use,
        count(*) FILTER (started_on = moment) AS starting
    FROM moments m
    JOIN runs r ON r.environment IS NOT DISTINCT FROM m.environment
        AND started_on <= moment AND moment < ended
    GROUP BY ALL
)
SELECT environment, moment::DATE AS day, sum(starting)::BIGINT AS n_starts,
    max(in_use) AS peak_workers, first(moment ORDER BY in_use DESC, moment) AS peak_at
FROM levels
GROUP BY ALL
