WITH begin_time AS (
    SELECT coalesce(date_trunc('second', max(started_on)), TIMESTAMP '2024-01-01') AS t
    FROM job_runs
    WHERE job_name = 'retail-core-prod' AND state = 'SUCCEEDED'
),
batch AS (
    SELECT *, TIMESTAMP '2024-03-02 06:00:00' AS _load_timestamp FROM shipments
    WHERE updated_at >= (SELECT t FROM begin_time)
),
target AS (
    SELECT * FROM stg_shipments ANTI JOIN batch USING (shipment_id)
    UNION ALL
    SELECT * FROM batch
),
ids AS (SELECT shipment_id FROM stg_shipments_tmp UNION SELECT shipment_id FROM batch)
SELECT i.shipment_id,
    (SELECT count(*) FROM stg_shipments_tmp l WHERE l.shipment_id = i.shipment_id) AS leftover_rows,
    i.shipment_id IN (SELECT shipment_id FROM batch) AS in_batch,
    count(t.shipment_id) AS target_rows,
    max(t.updated_at) AS newest_update, max(t._load_timestamp) AS newest_load
FROM ids i LEFT JOIN target t ON t.shipment_id = i.shipment_id
GROUP BY i.shipment_id
