WITH s AS (
    SELECT store_id, business_date, count(*) AS n, sum(amount) AS total, max(modified_at) AS newest
    FROM till_lines GROUP BY ALL
),
t AS (
    SELECT store_id, business_date, count(*) AS n, sum(amount) AS total, max(modified_at) AS newest
    FROM stg_till_lines GROUP BY ALL
)
SELECT coalesce(s.store_id, t.store_id) AS store_id,
    coalesce(s.business_date, t.business_date) AS business_date,
    coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows,
    coalesce(s.total, 0)::DECIMAL(22, 2) AS source_amount,
    coalesce(t.total, 0)::DECIMAL(22, 2) AS target_amount,
    s.newest AS source_newest, t.newest AS target_newest,
    source_rows = target_rows AND source_amount = target_amount
        AND source_newest IS NOT DISTINCT FROM target_newest AS in_balance
FROM s FULL JOIN t ON s.store_id IS NOT DISTINCT FROM t.store_id
    AND s.business_date IS NOT DISTINCT FROM t.business_date
