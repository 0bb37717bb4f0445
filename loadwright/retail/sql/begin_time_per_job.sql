SELECT job_name,
    CASE
        WHEN contains(job_name, '-') THEN array_to_string(string_split(job_name, '-')[:-2], '-')
        ELSE job_name
    END AS manifest_name,
    count(*) FILTER (state = 'SUCCEEDED') AS n_succeeded,
    coalesce(
        strftime(max(started_on) FILTER (state = 'SUCCEEDED'), '%Y-%m-%d %H:%M:%S'),
        '2024-01-01 00:00:00'
    ) AS begin_time,
    n_succeeded = 0 AS is_default
FROM job_runs
GROUP BY job_name
