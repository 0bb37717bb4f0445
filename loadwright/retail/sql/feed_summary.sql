WITH days AS (
    SELECT feed, due_at::DATE AS due_date, count(DISTINCT request_id) AS n_requests,
        last(coalesce(body_text, '') ORDER BY due_at, request_id) AS text
    FROM feed_requests
    GROUP BY ALL
),
expected AS (
    SELECT DISTINCT feed, due_at::DATE AS due_date, bucket_name, unnest(object_keys) AS object_key
    FROM feed_requests
),
checked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM bucket_objects o
        WHERE o.bucket_name = e.bucket_name AND starts_with(path, object_key)
    ) AS present
    FROM expected e
)
SELECT feed, due_date, n_requests, count(object_key) AS n_expected,
    count(*) FILTER (present) AS n_present, n_present = 0 AS no_data,
    CASE
        WHEN n_present > 0 THEN text
        ELSE 'Note: No data is available for todays feed, '
            || 'if you feel this is in error please contact us...... ' || text
    END AS message
FROM days LEFT JOIN checked USING (feed, due_date)
GROUP BY feed, due_date, n_requests, text
