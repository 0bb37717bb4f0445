SELECT * FROM stg_till_lines t
WHERE store_id IS NULL OR receipt_no IS NULL OR line_no IS NULL OR EXISTS (
    SELECT 1 FROM till_lines b
    WHERE b.store_id = t.store_id AND b.receipt_no = t.receipt_no AND b.line_no = t.line_no
)
