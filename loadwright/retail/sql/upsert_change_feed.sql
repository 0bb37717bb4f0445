WITH single AS (
    SELECT * EXCLUDE (_load_timestamp) FROM stg_shipments
    QUALIFY count(*) OVER (PARTITION BY shipment_id) = 1
),
changed AS (
    SELECT * FROM shipments WHERE updated_at >= TIMESTAMP '2024-02-17'
    EXCEPT
    SELECT * FROM single
)
SELECT
    CASE
        WHEN shipment_id IN (SELECT shipment_id FROM stg_shipments) THEN 'update_after'
        ELSE 'insert'
    END AS change_type,
    *, TIMESTAMP '2024-03-02 06:00:00' AS _load_timestamp
FROM changed
UNION ALL
SELECT 'update_before', * FROM stg_shipments SEMI JOIN changed USING (shipment_id)
