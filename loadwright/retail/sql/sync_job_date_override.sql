-- Spells out, for each source, the load that the retail-core manifest asks for.
WITH entries AS (
    SELECT manifest_name, entry_no::INT AS entry_no, e.*
    FROM (
        SELECT manifest_name, unnest(table_list) AS e,
            generate_subscripts(table_list, 1) AS entry_no
        FROM manifests
    )
),
begin_time AS (SELECT TIMESTAMP '2024-02-01' AS t),
shipment_batch AS (SELECT * FROM shipments WHERE updated_at >= (SELECT t FROM begin_time)),
till_batch AS (SELECT * FROM till_lines WHERE modified_at >= TIMESTAMP '2024-02-26'),
outcomes AS (
    SELECT 'products' AS source_tname, NULL::TIMESTAMP AS start_point,
        count(*) AS rows_loaded, 0 AS rows_kept
    FROM products
    UNION ALL
    SELECT 'shipments', (SELECT t FROM begin_time), count(*), (
        SELECT count(*) FROM stg_shipments
        WHERE shipment_id NOT IN (SELECT shipment_id FROM shipment_batch)
    )
    FROM shipment_batch
    UNION ALL
    SELECT 'till_lines', TIMESTAMP '2024-02-26', count(*), (
        SELECT count(*) FROM stg_till_lines
        ANTI JOIN till_batch USING (store_id, receipt_no, line_no)
    )
    FROM till_batch
    UNION ALL
    SELECT 'stock_moves', (SELECT t FROM begin_time), count(*), (
        SELECT count(*) FROM stg_stock_moves
    )
    FROM stock_moves WHERE moved_at >= (SELECT t FROM begin_time)
)
SELECT entry_no,
    replace(target_db, '{{ENV}}', 'PROD') || '.' || target_schema || '.' || target_tname AS target,
    CASE
        WHEN load_type = 'full' THEN 'full'
        WHEN load_type = 'append' AND trim(primary_key) <> '' THEN 'upsert'
        WHEN load_type = 'append' THEN 'append'
        ELSE 'skip'
    END AS mode,
    start_point, rows_loaded, rows_kept + rows_loaded AS target_rows
FROM entries e
LEFT JOIN outcomes o ON o.source_tname = e.source_tname AND load_type IN ('full', 'append')
WHERE manifest_name = 'retail-core'
