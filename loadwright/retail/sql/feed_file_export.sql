SELECT 'exports/takings/takings_' || coalesce(business_date::TEXT, 'undated') || '.csv' AS path,
    store_id, business_date, nullif(p.sku, '') AS sku, sum(quantity)::BIGINT AS units,
    sum(amount)::DECIMAL(22, 2) AS amount
FROM stg_till_lines LEFT JOIN products p USING (product_id)
GROUP BY ALL
