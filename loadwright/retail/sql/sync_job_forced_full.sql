WITH entries AS (
    SELECT manifest_name, entry_no::INT AS entry_no, e.*
    FROM (
        SELECT manifest_name, unnest(table_list) AS e,
            generate_subscripts(table_list, 1) AS entry_no
        FROM manifests
    )
),
sizes AS (
    SELECT 'products' AS name, count(*) AS n FROM products
    UNION ALL SELECT 'shipments', count(*) FROM shipments
    UNION ALL SELECT 'till_lines', count(*) FROM till_lines
    UNION ALL SELECT 'stock_moves', count(*) FROM stock_moves
    UNION ALL SELECT 'stg_shipments', count(*) FROM stg_shipments
    UNION ALL SELECT 'stg_till_lines', count(*) FROM stg_till_lines
    UNION ALL SELECT 'stg_stock_moves', count(*) FROM stg_stock_moves
)
SELECT entry_no,
    replace(target_db, '{{ENV}}', 'PROD') || '.' || target_schema || '.' || target_tname AS target,
    coalesce(t.n, 0) AS rows_before, s.n AS rows_loaded, s.n AS target_rows,
    CASE WHEN s.n > 0 THEN TIMESTAMP '2024-03-02 06:00:00' END AS oldest_load
FROM entries
JOIN sizes s ON s.name = source_tname
LEFT JOIN sizes t ON t.name = target_tname
WHERE manifest_name = 'retail-core'
