WITH sides AS (
    SELECT COLUMNS(*)::TEXT, true AS in_batch FROM till_lines
    WHERE modified_at >= TIMESTAMP '2024-02-26'
    UNION ALL
    SELECT COLUMNS(* EXCLUDE _load_timestamp)::TEXT, false FROM stg_till_lines
),
cells AS (
    SELECT *,
        CASE
            WHEN column_name IN ('business_date', 'sold_at', 'modified_at', 'received_at')
                THEN floor(epoch(text::TIMESTAMP) / 3600)
        END AS hour_no,
        CASE WHEN column_name NOT IN ('market', 'line_status', 'note')
            THEN coalesce(hour_no, try_cast(text AS DOUBLE))
        END AS place,
        coalesce(hour_no, sign(place) * coalesce(floor(ln(nullif(abs(place), 0)) * 200) + 2e5, 0))
            AS step
    FROM sides UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE in_batch)))
),
ranked AS (
    SELECT *, count(step) FILTER (NOT in_batch) OVER (PARTITION BY column_name) AS total,
        count(step) FILTER (NOT in_batch) OVER (PARTITION BY column_name ORDER BY step) AS through,
        count(step) FILTER (NOT in_batch) OVER (PARTITION BY column_name, step) AS alike
    FROM cells
),
counts AS (
    SELECT column_name, count(*) FILTER (in_batch) AS b, count(*) FILTER (NOT in_batch) AS s,
        first(text ORDER BY place, text) AS low, last(text ORDER BY place, text) AS high
    FROM ranked
    GROUP BY column_name, step IS NULL, CASE WHEN step IS NULL THEN text ELSE (
        floor((through - alike) * 20 / nullif(total, 0)) + ceil(through * 20 / nullif(total, 0))
    )::TEXT END
),
shares AS (
    SELECT *, if(low = high, low, low || ' to ' || high) AS value,
        b / nullif(sum(b) OVER own, 0) AS batch_share,
        s / nullif(sum(s) OVER own, 0) AS stored_share
    FROM counts
    WINDOW own AS (PARTITION BY column_name)
)
SELECT column_name, round(sum(abs(batch_share - stored_share)) OVER own / 2, 6) AS distance,
    count(*) FILTER (s = 0) OVER own AS new_values, value AS top_value, batch_share, stored_share
FROM shares
WINDOW own AS (PARTITION BY column_name)
QUALIFY row_number() OVER (own ORDER BY abs(batch_share - stored_share) DESC, value DESC) = 1
