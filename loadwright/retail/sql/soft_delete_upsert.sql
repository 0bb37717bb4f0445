WITH batch AS (SELECT * FROM shipments WHERE updated_at >= TIMESTAMP '2024-02-17')
SELECT * FROM stg_shipments ANTI JOIN batch USING (shipment_id)
UNION ALL
SELECT *, TIMESTAMP '2024-03-02 06:00:00' FROM batch WHERE status IS DISTINCT FROM 'CANCELLED'
