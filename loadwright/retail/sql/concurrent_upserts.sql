WITH batches AS (
    SELECT *,
        CASE
            WHEN updated_at < TIMESTAMP '2024-02-27' THEN TIMESTAMP '2024-03-02 05:59:00'
            ELSE TIMESTAMP '2024-03-02 06:00:00'
        END AS _load_timestamp
    FROM shipments
    WHERE updated_at >= TIMESTAMP '2024-02-01'
)
SELECT * FROM stg_shipments ANTI JOIN batches USING (shipment_id)
UNION ALL
SELECT * FROM batches
