WITH runs AS (SELECT * FROM job_runs WHERE started_on <= TIMESTAMP '2024-03-02 06:00:00'),
rhythms AS (
    SELECT job_name, count(*) AS n_planned,
        (epoch_us(max(started_on)) - epoch_us(min(started_on))) // 1000000
            // nullif(count(*) - 1, 0) AS usual_gap_seconds
    FROM runs
    WHERE coalesce(attempt, 0) = 0
    GROUP BY job_name
),
latest AS (
    SELECT * FROM runs
    QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY started_on DESC, run_id DESC) = 1
)
SELECT job_name, if(usual_gap_seconds IS NULL, 'rhythm_unknown', 'overdue') AS status,
    coalesce(n_planned, 0) AS n_starts, started_on AS last_started_on, state AS last_state,
    usual_gap_seconds,
    (epoch_us(TIMESTAMP '2024-03-02 06:00:00') - epoch_us(started_on)) // 1000000 AS silent_seconds
FROM latest LEFT JOIN rhythms USING (job_name)
WHERE usual_gap_seconds IS NULL OR silent_seconds > 3 * usual_gap_seconds
