WITH objects AS (SELECT DISTINCT * FROM bucket_objects),
expected AS (
    SELECT request_id, generate_subscripts(object_keys, 1)::INT AS key_no, feed, bucket_name,
        unnest(object_keys) AS object_key
    FROM (SELECT DISTINCT * FROM feed_requests)
)
SELECT request_id, key_no, feed, object_key, count(path) AS n_matches,
    coalesce(sum(length), 0)::BIGINT AS matched_bytes,
    count(*) FILTER (path = object_key) > 0 AS exact_present
FROM expected e
LEFT JOIN objects o ON o.bucket_name = e.bucket_name AND starts_with(path, object_key)
GROUP BY ALL
