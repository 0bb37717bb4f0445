SELECT * FROM stg_shipments ANTI JOIN stg_shipments_tmp USING (shipment_id)
UNION ALL
SELECT * FROM stg_shipments_tmp
QUALIFY _load_timestamp = max(_load_timestamp) OVER (PARTITION BY shipment_id)
