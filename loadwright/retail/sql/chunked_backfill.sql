WITH chunks AS (
    SELECT n::INT AS chunk_no, TIMESTAMP '2024-01-01' + to_days(14 * (n::INT - 1)) AS chunk_from
    FROM range(1, 6) r(n)
),
loaded AS (
    SELECT store_id, receipt_no, line_no,
        (SELECT max(chunk_no) FROM chunks WHERE chunk_from <= modified_at) AS chunk_no
    FROM till_lines
),
deleted AS (
    SELECT chunk_no FROM stg_till_lines
    JOIN (SELECT store_id, receipt_no, line_no, min(chunk_no) AS chunk_no FROM loaded GROUP BY ALL)
        USING (store_id, receipt_no, line_no)
),
counted AS (
    SELECT *,
        (SELECT count(*) FROM loaded l WHERE l.chunk_no = c.chunk_no) AS rows_loaded,
        (SELECT count(*) FROM deleted d WHERE d.chunk_no = c.chunk_no) AS rows_deleted
    FROM chunks c
)
SELECT *,
    (SELECT count(*) FROM stg_till_lines)
        + (sum(rows_loaded - rows_deleted) OVER (ORDER BY chunk_no))::BIGINT AS target_rows
FROM counted
