WITH entries AS (
    SELECT manifest_name, entry_no::INT AS entry_no, e.*
    FROM (
        SELECT manifest_name, unnest(table_list) AS e,
            generate_subscripts(table_list, 1) AS entry_no
        FROM manifests
    )
),
jobs AS (
    SELECT job_name, max(started_on) FILTER (state = 'SUCCEEDED') AS last_success,
        CASE
            WHEN contains(job_name, '-') THEN array_to_string(string_split(job_name, '-')[:-2], '-')
            ELSE job_name
        END AS manifest_name
    FROM job_runs
    GROUP BY job_name
)
SELECT job_name, entry_no, source_tname, cdc_column,
    CASE
        WHEN lookback_days <> 0 THEN 'lookback'
        WHEN last_success IS NULL THEN 'default'
        ELSE 'begin_time'
    END AS basis,
    CASE
        WHEN coalesce(lookback_days, 0) = 0
            THEN coalesce(date_trunc('second', last_success), TIMESTAMP '2024-01-01')
        WHEN lookback_days BETWEEN DATE '2024-03-02' - DATE '9999-12-31'
                AND DATE '2024-03-02' - DATE '0001-01-01'
            THEN (DATE '2024-03-02' - lookback_days)::TIMESTAMP
    END AS start_point
FROM jobs JOIN entries USING (manifest_name)
WHERE load_type = 'append'
