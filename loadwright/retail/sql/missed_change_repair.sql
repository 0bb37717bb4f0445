WITH begin_time AS (
    SELECT coalesce(date_trunc('second', max(started_on)), TIMESTAMP '2024-01-01') AS t
    FROM job_runs
    WHERE job_name = 'retail-core-prod' AND state = 'SUCCEEDED'
),
stored AS (
    SELECT *, count(*) OVER (PARTITION BY shipment_id) AS n FROM stg_shipments
    QUALIFY row_number() OVER (PARTITION BY shipment_id) = 1
),
compared AS (
    SELECT s.shipment_id, coalesce(n, 0) AS replaced_rows,
        s.updated_at IS DISTINCT FROM t.updated_at AS is_late,
        concat_ws(
            ',',
            CASE WHEN s.store_id IS DISTINCT FROM t.store_id THEN 'store_id' END,
            CASE WHEN s.status IS DISTINCT FROM t.status THEN 'status' END,
            CASE WHEN s.carrier IS DISTINCT FROM t.carrier THEN 'carrier' END,
            CASE WHEN s.freight IS DISTINCT FROM t.freight THEN 'freight' END,
            CASE WHEN s.consignee IS DISTINCT FROM t.consignee THEN 'consignee' END,
            CASE WHEN s.instructions IS DISTINCT FROM t.instructions THEN 'instructions' END,
            CASE WHEN s.created_at IS DISTINCT FROM t.created_at THEN 'created_at' END,
            CASE WHEN s.updated_at IS DISTINCT FROM t.updated_at THEN 'updated_at' END
        ) AS names
    FROM shipments s LEFT JOIN stored t ON t.shipment_id = s.shipment_id
    WHERE s.updated_at IS NULL OR s.updated_at < (SELECT t FROM begin_time)
)
SELECT shipment_id,
    CASE
        WHEN replaced_rows = 0 THEN 'absent'
        WHEN replaced_rows > 1 THEN 'repeated'
        WHEN is_late THEN 'late'
        ELSE 'silent'
    END AS cause,
    replaced_rows, CASE WHEN replaced_rows = 1 THEN names END AS changed_columns
FROM compared
WHERE replaced_rows <> 1 OR names <> ''
