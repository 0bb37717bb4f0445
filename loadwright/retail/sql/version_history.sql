WITH sightings AS (
    SELECT * FROM stg_shipments_tmp
    UNION
    SELECT * FROM stg_shipments ANTI JOIN stg_shipments_tmp USING (shipment_id, _load_timestamp)
),
states AS (
    SELECT *, (store_id, status, carrier, freight, consignee, instructions) AS state FROM sightings
),
starts AS (
    SELECT * FROM states
    QUALIFY state
        IS DISTINCT FROM lag(state) OVER (PARTITION BY shipment_id ORDER BY _load_timestamp)
)
SELECT shipment_id, (row_number() OVER w)::INT AS version_no,
    store_id, status, carrier, freight, consignee, instructions,
    _load_timestamp AS valid_from, lead(_load_timestamp) OVER w AS valid_to,
    lead(_load_timestamp) OVER w IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY shipment_id ORDER BY _load_timestamp)
