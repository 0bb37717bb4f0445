WITH target AS (SELECT * EXCLUDE (_load_timestamp) FROM stg_till_lines),
facts AS (
    SELECT *, 'source' AS fact FROM till_lines
    UNION ALL SELECT *, 'target' FROM target
    UNION ALL SELECT *, 'missing' FROM (FROM till_lines EXCEPT ALL FROM target)
    UNION ALL SELECT *, 'extra' FROM (FROM target EXCEPT ALL FROM till_lines)
)
SELECT store_id, receipt_no, line_no,
    count(*) FILTER (fact = 'source') AS source_rows,
    count(*) FILTER (fact = 'target') AS target_rows,
    count(*) FILTER (fact = 'missing') AS missing_rows,
    count(*) FILTER (fact = 'extra') AS extra_rows,
    CASE
        WHEN target_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'extra' ELSE 'different'
    END AS verdict
FROM facts
GROUP BY store_id, receipt_no, line_no
HAVING missing_rows + extra_rows > 0
