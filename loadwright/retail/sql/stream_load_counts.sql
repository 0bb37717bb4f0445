SELECT market, date_trunc('hour', modified_at) AS hour_start, count(*) AS n_rows,
    count(*) FILTER (store_id IS NULL OR receipt_no IS NULL OR line_no IS NULL) AS n_null_key,
    count(*) FILTER (received_at > modified_at + INTERVAL 1 HOUR) AS n_late,
    sum(amount)::DECIMAL(22, 2) AS total_amount
FROM till_lines
GROUP BY ALL
