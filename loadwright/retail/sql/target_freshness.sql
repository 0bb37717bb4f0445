WITH sides (target_name, store_id, changed, loaded) AS (
    SELECT 'stg_till_lines', store_id, modified_at, NULL::TIMESTAMP FROM till_lines
    UNION ALL
    SELECT 'stg_till_lines', store_id, modified_at, _load_timestamp FROM stg_till_lines
    UNION ALL
    SELECT 'stg_shipments', store_id, updated_at, NULL::TIMESTAMP FROM shipments
    UNION ALL
    SELECT 'stg_shipments', store_id, updated_at, _load_timestamp FROM stg_shipments
    UNION ALL
    SELECT 'stg_stock_moves', store_id, moved_at, NULL::TIMESTAMP FROM stock_moves
    UNION ALL
    SELECT 'stg_stock_moves', store_id, moved_at, _load_timestamp FROM stg_stock_moves
),
marked AS (
    SELECT *, changed <= TIMESTAMP '2024-03-02 06:00:00' AS usable,
        max(changed) FILTER (usable AND loaded IS NOT NULL)
            OVER (PARTITION BY target_name, store_id) AS newest
    FROM sides
)
SELECT target_name, store_id,
    max(changed) FILTER (usable AND loaded IS NULL) AS source_newest,
    max(newest) AS target_newest, max(loaded) AS last_load,
    date_diff('second', target_newest, source_newest) AS lag_seconds,
    count(*) FILTER (usable AND loaded IS NULL AND (newest IS NULL OR changed > newest))
        AS pending_rows
FROM marked
GROUP BY target_name, store_id
