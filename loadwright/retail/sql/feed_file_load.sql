WITH files AS (
    SELECT DISTINCT bucket_name, path,
        string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)) AS lines
    FROM bucket_objects
    WHERE ends_with(path, '.csv')
),
lines AS (
    SELECT bucket_name, path, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
    FROM files
),
typed AS (
    SELECT *, string_split(line, ',') AS f,
        CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS store,
        CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f[2] >= '0001'
            THEN try_cast(f[2] AS DATE) END AS day,
        CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN try_cast(f[4] AS INT) END AS n,
        CASE WHEN regexp_full_match(f[5], '-?[0-9]+(\.[0-9]{1,2})?')
            THEN try_cast(f[5] AS DECIMAL(12, 2)) END AS total,
        CASE
            WHEN len(f) <> 5 THEN 'field_count'
            WHEN f[1] <> '' AND store IS NULL OR f[2] <> '' AND day IS NULL
                OR f[4] <> '' AND n IS NULL OR f[5] <> '' AND total IS NULL THEN 'bad_value'
        END AS problem
    FROM lines
    WHERE line_no > 1 AND line <> ''
)
SELECT bucket_name, path, line_no, store AS store_id, day AS business_date,
    nullif(f[3], '') AS sku, n AS units, total AS amount, problem, NULL::VARCHAR AS raw_line
FROM typed WHERE problem IS NULL
UNION ALL
SELECT bucket_name, path, line_no, NULL, NULL, NULL, NULL, NULL, problem, line
FROM typed WHERE problem IS NOT NULL
