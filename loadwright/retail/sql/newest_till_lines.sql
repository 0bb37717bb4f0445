-- What the streaming upsert stores, without the load timestamps, which are the wall clock's.
SELECT DISTINCT * FROM till_lines
WHERE store_id IS NOT NULL AND receipt_no IS NOT NULL AND line_no IS NOT NULL
QUALIFY rank() OVER (
    PARTITION BY store_id, receipt_no, line_no
    ORDER BY modified_at DESC NULLS LAST, received_at DESC NULLS LAST
) = 1
