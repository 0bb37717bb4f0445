-- Builds the whole history at once, which adding the batch to the stored one has to equal.
WITH batch AS (
    SELECT *, TIMESTAMP '2024-03-02 06:00:00' AS _load_timestamp
    FROM shipments
    WHERE updated_at >= (
        SELECT coalesce(date_trunc('second', max(started_on)), TIMESTAMP '2024-01-01')
        FROM job_runs
        WHERE job_name = 'retail-core-prod' AND state = 'SUCCEEDED'
    )
),
sightings AS (
    SELECT * FROM stg_shipments ANTI JOIN batch USING (shipment_id, _load_timestamp)
    UNION
    SELECT * FROM batch
),
versions AS (
    SELECT *, (store_id, status, carrier, freight, consignee, instructions) AS state
    FROM sightings
    QUALIFY state
        IS DISTINCT FROM lag(state) OVER (PARTITION BY shipment_id ORDER BY _load_timestamp)
)
SELECT shipment_id, (row_number() OVER own)::INT AS version_no,
    store_id, status, carrier, freight, consignee, instructions, _load_timestamp AS valid_from,
    lead(_load_timestamp) OVER own AS valid_to, valid_to IS NULL AS is_current
FROM versions
WINDOW own AS (PARTITION BY shipment_id ORDER BY _load_timestamp)
