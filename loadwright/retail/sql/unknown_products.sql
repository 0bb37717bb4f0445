SELECT product_id, target_name, count(*) AS n_rows,
    min(_load_timestamp) AS first_load, max(_load_timestamp) AS last_load
FROM (
    SELECT 'stg_till_lines' AS target_name, product_id, _load_timestamp FROM stg_till_lines
    UNION ALL
    SELECT 'stg_stock_moves', product_id, _load_timestamp FROM stg_stock_moves
)
ANTI JOIN products USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY ALL
