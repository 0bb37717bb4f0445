WITH files AS (
    SELECT DISTINCT bucket_name, path, length, modification_time,
        NOT EXISTS (
            SELECT 1 FROM feed_requests r
            WHERE r.bucket_name = o.bucket_name AND list_contains(object_keys, path)
        ) AS unclaimed
    FROM bucket_objects o
    WHERE NOT ends_with(path, '/')
),
placed AS (
    SELECT *,
        unnest([left(path, n) FOR n IN range(length(path)) IF n = 0 OR path[n] = '/']) AS folder
    FROM files
    WHERE path <> ''
    UNION ALL
    SELECT *, '' FROM files WHERE path = ''
)
SELECT bucket_name, folder, count(*) AS n_objects, sum(length)::BIGINT AS total_bytes,
    count(*) FILTER (unclaimed) AS n_unclaimed,
    coalesce(sum(length) FILTER (unclaimed), 0)::BIGINT AS unclaimed_bytes,
    max(modification_time) AS newest
FROM placed
GROUP BY ALL
