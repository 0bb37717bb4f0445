SELECT * FROM stg_stock_moves
UNION ALL
SELECT *, TIMESTAMP '2024-03-02 06:00:00'
FROM (
    SELECT * FROM stock_moves WHERE moved_at >= TIMESTAMP '2024-02-17'
    EXCEPT ALL
    SELECT * EXCLUDE (_load_timestamp) FROM stg_stock_moves
)
