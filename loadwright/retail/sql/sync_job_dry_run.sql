-- Spells out, for each source, the load that the retail-core manifest asks for.
WITH entries AS (
    SELECT entry_no::INT AS entry_no, e.*
    FROM (
        SELECT unnest(table_list) AS e, generate_subscripts(table_list, 1) AS entry_no
        FROM manifests WHERE manifest_name = 'retail-core'
    )
),
begin_time AS (
    SELECT coalesce(date_trunc('second', max(started_on)), TIMESTAMP '2024-01-01') AS t
    FROM job_runs
    WHERE job_name = 'retail-core-prod' AND state = 'SUCCEEDED'
),
shipment_batch AS (SELECT * FROM shipments WHERE updated_at >= (SELECT t FROM begin_time)),
till_batch AS (SELECT * FROM till_lines WHERE modified_at >= TIMESTAMP '2024-02-26'),
outcomes AS (
    SELECT 'products' AS source_tname, 'full' AS mode, NULL::TIMESTAMP AS start_point,
        count(*) AS rows_to_load, 0 AS rows_before, 0 AS rows_to_delete
    FROM products
    UNION ALL
    SELECT 'shipments', 'upsert', (SELECT t FROM begin_time), count(*),
        (SELECT count(*) FROM stg_shipments),
        (SELECT count(*) FROM stg_shipments SEMI JOIN shipment_batch USING (shipment_id))
    FROM shipment_batch
    UNION ALL
    SELECT 'till_lines', 'upsert', TIMESTAMP '2024-02-26', count(*),
        (SELECT count(*) FROM stg_till_lines),
        (
            SELECT count(*) FROM stg_till_lines
            SEMI JOIN till_batch USING (store_id, receipt_no, line_no)
        )
    FROM till_batch
    UNION ALL
    SELECT 'stock_moves', 'append', (SELECT t FROM begin_time), count(*),
        (SELECT count(*) FROM stg_stock_moves), 0
    FROM stock_moves WHERE moved_at >= (SELECT t FROM begin_time)
)
SELECT entry_no,
    replace(target_db, '{{ENV}}', 'PROD') || '.' || target_schema || '.' || target_tname AS target,
    mode, start_point, rows_before, rows_to_delete, rows_to_load,
    rows_before - rows_to_delete + rows_to_load AS rows_after
FROM entries JOIN outcomes USING (source_tname)
WHERE load_type IN ('full', 'append')
