WITH asked AS (
    SELECT request_id, due_at, content,
        share_name || '/' || remote_folder || '/'
            || coalesce(nullif(remote_file_name, ''), string_split(object_keys[1], '/')[-1])
            AS destination,
        coalesce(
            length(destination) <= 200
                AND regexp_full_match(
                    destination, '([A-Za-z0-9_=-]+/)+[A-Za-z0-9_ -]+(\.[A-Za-z]+)+'
                ),
            false
        ) AS safe,
        row_number() OVER (
            PARTITION BY destination, content IS NULL ORDER BY due_at DESC, request_id DESC
        ) AS place
    FROM (SELECT DISTINCT * FROM feed_requests WHERE channel = 'share') r
    LEFT JOIN (SELECT DISTINCT * FROM bucket_objects) o
        ON o.bucket_name = r.bucket_name AND o.path = object_keys[1]
)
SELECT request_id, destination,
    CASE
        WHEN content IS NULL THEN 'missing'
        WHEN NOT safe THEN 'refused'
        WHEN place > 1 THEN 'replaced'
        ELSE 'copied'
    END AS status,
    CASE WHEN status = 'copied' THEN strlen(content) END AS file_bytes
FROM asked
