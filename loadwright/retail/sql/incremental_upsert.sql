WITH begin_time AS (
    SELECT coalesce(date_trunc('second', max(started_on)), TIMESTAMP '2024-01-01') AS t
    FROM job_runs
    WHERE job_name = 'retail-core-prod' AND state = 'SUCCEEDED'
),
batch AS (
    SELECT *, TIMESTAMP '2024-03-02 06:00:00' AS _load_timestamp
    FROM shipments
    WHERE updated_at >= (SELECT t FROM begin_time)
)
SELECT * FROM stg_shipments t
WHERE NOT EXISTS (
    SELECT 1 FROM batch b
    WHERE b.shipment_id = t.shipment_id
)
UNION ALL
SELECT * FROM batch
