SELECT DISTINCT request_id, object_key, feed, due_at, modification_time AS arrived_at, length,
    modification_time > due_at AS is_late
FROM (SELECT *, unnest(object_keys) AS object_key FROM feed_requests) r
JOIN bucket_objects o ON o.bucket_name = r.bucket_name AND o.path = object_key
WHERE modification_time BETWEEN due_at - INTERVAL 24 HOUR AND due_at + INTERVAL 24 HOUR
