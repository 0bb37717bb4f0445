SELECT run_id,
    CASE WHEN state = 'SUCCEEDED' THEN 'DBT Success' ELSE 'DBT Failed' END AS summary,
    CASE WHEN state = 'SUCCEEDED' THEN 'DAG SUCCESS:' ELSE 'DAG FAILED:' END AS activity_title,
    dag_id || ' @ ' || coalesce(dag_run_id, '') AS activity_subtitle,
    'Task Id' AS fact_name, task_id AS fact_value, '0076D7' AS theme_color
FROM job_runs
WHERE dag_id IS NOT NULL AND state IN ('SUCCEEDED', 'FAILED', 'ERROR', 'TIMEOUT', 'STOPPED')
