WITH loads AS (
    SELECT 'stg_till_lines' AS target_name, _load_timestamp, count(*) AS n_rows
    FROM stg_till_lines GROUP BY ALL
    UNION ALL
    SELECT 'stg_shipments' AS target_name, _load_timestamp, count(*) AS n_rows
    FROM stg_shipments GROUP BY ALL
    UNION ALL
    SELECT 'stg_shipments_tmp' AS target_name, _load_timestamp, count(*) AS n_rows
    FROM stg_shipments_tmp GROUP BY ALL
    UNION ALL
    SELECT 'stg_stock_moves' AS target_name, _load_timestamp, count(*) AS n_rows
    FROM stg_stock_moves GROUP BY ALL
)
SELECT l.*, run_id, state, started_on
FROM loads l
LEFT JOIN job_runs ON job_name = 'retail-core-prod' AND started_on <= _load_timestamp
    AND (completed_on IS NULL OR completed_on >= _load_timestamp)
QUALIFY row_number() OVER (
    PARTITION BY target_name, _load_timestamp ORDER BY started_on DESC, run_id DESC
) = 1
