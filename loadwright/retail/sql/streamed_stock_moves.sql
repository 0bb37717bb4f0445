-- What the streaming append stores, without the load timestamps, which are the wall clock's.
SELECT * FROM stock_moves WHERE moved_at >= TIMESTAMP '2024-01-01'
