SELECT * EXCLUDE (_load_timestamp) FROM stg_shipments
UNION
SELECT * EXCLUDE (_load_timestamp) FROM stg_shipments_tmp
