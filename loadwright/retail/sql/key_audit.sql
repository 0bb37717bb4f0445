WITH candidates (table_name, primary_key) AS (
    VALUES ('till_lines', 'store_id,receipt_no,line_no'), ('till_lines', 'receipt_no,line_no'),
        ('stg_till_lines', 'store_id,receipt_no,line_no'), ('stg_shipments', 'shipment_id'),
        ('stock_moves', 'store_id,product_id,moved_at'), ('products', 'sku')
),
per_key AS (
    SELECT 'till_lines' AS table_name, 'store_id,receipt_no,line_no' AS primary_key,
        store_id IS NULL OR receipt_no IS NULL OR line_no IS NULL AS has_null,
        count(*) AS n, count(DISTINCT r) AS variants
    FROM till_lines r GROUP BY store_id, receipt_no, line_no
    UNION ALL
    SELECT 'till_lines' AS table_name, 'receipt_no,line_no' AS primary_key,
        receipt_no IS NULL OR line_no IS NULL AS has_null,
        count(*) AS n, count(DISTINCT r) AS variants
    FROM till_lines r GROUP BY receipt_no, line_no
    UNION ALL
    SELECT 'stg_till_lines' AS table_name, 'store_id,receipt_no,line_no' AS primary_key,
        store_id IS NULL OR receipt_no IS NULL OR line_no IS NULL AS has_null,
        count(*) AS n, count(DISTINCT r) AS variants
    FROM (SELECT * EXCLUDE (_load_timestamp) FROM stg_till_lines) r
    GROUP BY store_id, receipt_no, line_no
    UNION ALL
    SELECT 'stg_shipments' AS table_name, 'shipment_id' AS primary_key,
        shipment_id IS NULL AS has_null,
        count(*) AS n, count(DISTINCT r) AS variants
    FROM (SELECT * EXCLUDE (_load_timestamp) FROM stg_shipments) r GROUP BY shipment_id
    UNION ALL
    SELECT 'stock_moves' AS table_name, 'store_id,product_id,moved_at' AS primary_key,
        store_id IS NULL OR product_id IS NULL OR moved_at IS NULL AS has_null,
        count(*) AS n, count(DISTINCT r) AS variants
    FROM stock_moves r GROUP BY store_id, product_id, moved_at
    UNION ALL
    SELECT 'products' AS table_name, 'sku' AS primary_key,
        sku IS NULL AS has_null,
        count(*) AS n, count(DISTINCT r) AS variants
    FROM products r GROUP BY sku
)
SELECT table_name, primary_key, coalesce(sum(n), 0)::BIGINT AS n_rows,
    coalesce(sum(n) FILTER (has_null), 0)::BIGINT AS null_key_rows,
    count(*) FILTER (NOT has_null) AS n_keys,
    count(*) FILTER (NOT has_null AND n > 1) AS repeated_keys,
    count(*) FILTER (NOT has_null AND variants > 1) AS conflicting_keys,
    coalesce(max(n) FILTER (NOT has_null), 0) AS max_rows_per_key,
    null_key_rows = 0 AND repeated_keys = 0 AS is_usable
FROM candidates LEFT JOIN per_key USING (table_name, primary_key)
GROUP BY table_name, primary_key
