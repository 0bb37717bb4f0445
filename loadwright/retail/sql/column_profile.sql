WITH cells AS (
    SELECT 'till_lines' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM till_lines)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shipments' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shipments)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stock_moves' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stock_moves)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
layout AS (
    SELECT table_name, column_name, ordinal_position::INT AS column_no, data_type
    FROM information_schema.columns
    WHERE table_name IN ('till_lines', 'shipments', 'stock_moves')
)
SELECT table_name, column_name, column_no, count(cells.column_name) AS n_rows,
    n_rows - count(value) AS n_null, count(DISTINCT value) AS n_distinct,
    (max(length(value)) FILTER (data_type = 'VARCHAR'))::INT AS max_length,
    min(try_cast(value AS TIMESTAMP)) FILTER (data_type IN ('DATE', 'TIMESTAMP')) AS min_time,
    max(try_cast(value AS TIMESTAMP)) FILTER (data_type IN ('DATE', 'TIMESTAMP')) AS max_time
FROM layout LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
