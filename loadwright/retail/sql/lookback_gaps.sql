WITH entries AS (
    SELECT manifest_name, entry_no::INT AS entry_no, e.*
    FROM (
        SELECT manifest_name, unnest(table_list) AS e,
            generate_subscripts(table_list, 1) AS entry_no
        FROM manifests
    )
),
successes AS (
    SELECT run_id, job_name, started_on, full_load_flag,
        CASE
            WHEN contains(job_name, '-') THEN array_to_string(string_split(job_name, '-')[:-2], '-')
            ELSE job_name
        END AS manifest_name,
        lag(started_on) OVER w AS gap_from,
        count(*) FILTER (full_load_flag = 'Y')
            OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) > 0 AS healed
    FROM job_runs
    WHERE state = 'SUCCEEDED'
    WINDOW w AS (PARTITION BY job_name ORDER BY started_on, run_id)
)
SELECT run_id, entry_no, job_name, target_tname, gap_from,
    try((started_on::DATE - lookback_days)::TIMESTAMP) AS gap_to, healed
FROM successes JOIN entries USING (manifest_name)
WHERE load_type = 'append' AND lookback_days > 0 AND full_load_flag IS DISTINCT FROM 'Y'
    AND gap_to > gap_from
