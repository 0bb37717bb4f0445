WITH objects AS (SELECT DISTINCT * FROM bucket_objects),
expected AS (
    SELECT DISTINCT request_id, feed, due_at, bucket_name, unnest(object_keys) AS object_key
    FROM feed_requests
),
checked AS (
    SELECT request_id, feed, due_at, object_key, count(path) > 0 AS matched,
        max(modification_time) FILTER (path = object_key) AS arrived
    FROM expected e
    LEFT JOIN objects o ON o.bucket_name = e.bucket_name AND starts_with(path, object_key)
    WHERE object_key IS NOT NULL
    GROUP BY ALL
)
SELECT feed, count(object_key) AS n_expected,
    count(*) FILTER (arrived <= due_at) AS n_on_time,
    count(*) FILTER (arrived > due_at) AS n_late,
    count(*) FILTER (arrived IS NULL AND matched) AS n_prefix_only,
    count(*) FILTER (NOT matched) AS n_absent,
    max((epoch_us(arrived) - epoch_us(due_at)) // 1000000) FILTER (arrived > due_at)
        AS max_delay_seconds
FROM (SELECT DISTINCT feed FROM feed_requests) LEFT JOIN checked USING (feed)
GROUP BY feed
