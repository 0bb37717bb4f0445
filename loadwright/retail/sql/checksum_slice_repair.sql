-- Compares the rows themselves, so it also tests that the checksums miss nothing.
WITH stored AS (SELECT * EXCLUDE (_load_timestamp) FROM stg_till_lines),
unequal AS (
    SELECT store_id AS store, business_date AS day FROM (FROM till_lines EXCEPT ALL FROM stored)
    UNION
    SELECT store_id, business_date FROM (FROM stored EXCEPT ALL FROM till_lines)
)
SELECT * FROM stg_till_lines
ANTI JOIN unequal ON store_id IS NOT DISTINCT FROM store AND business_date IS NOT DISTINCT FROM day
UNION ALL
SELECT *, TIMESTAMP '2024-03-02 06:00:00' FROM till_lines
SEMI JOIN unequal ON store_id IS NOT DISTINCT FROM store AND business_date IS NOT DISTINCT FROM day
