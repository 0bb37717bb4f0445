SELECT store_id, previous + 1 AS first_missing, receipt_no - 1 AS last_missing,
    receipt_no - previous - 1 AS n_missing
FROM (
    SELECT *, lag(receipt_no) OVER (PARTITION BY store_id ORDER BY receipt_no) AS previous
    FROM stg_till_lines
    WHERE store_id IS NOT NULL AND receipt_no IS NOT NULL
)
WHERE receipt_no > previous + 1
