WITH counted AS (
    SELECT *, count(*) OVER (
        PARTITION BY store_id, product_id, move_type, quantity, scanner, moved_at, posted_at,
            _load_timestamp
    ) AS n
    FROM stg_stock_moves
)
SELECT * EXCLUDE (n) FROM counted
QUALIFY rank() OVER (
    PARTITION BY store_id, product_id, move_type, quantity, scanner, moved_at, posted_at
    ORDER BY n DESC, _load_timestamp
) = 1
