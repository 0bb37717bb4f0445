WITH objects AS (
    SELECT DISTINCT bucket_name, path, coalesce(strlen(content), octet_length(payload)) AS size
    FROM bucket_objects LEFT JOIN object_bytes USING (bucket_name, path)
),
mails AS (
    SELECT DISTINCT request_id, bucket_name, object_keys, sender,
        [r FOR r IN coalesce(recipients, []) IF r IS NOT NULL] AS recipients
    FROM feed_requests WHERE channel = 'mail'
),
keys AS (
    SELECT request_id, exact.path IS NOT NULL AS is_exact, exact.size,
        EXISTS (
            SELECT 1 FROM objects o
            WHERE o.bucket_name = e.bucket_name AND starts_with(o.path, object_key)
        ) AS is_found
    FROM (SELECT request_id, bucket_name, unnest(object_keys) AS object_key FROM mails) e
    LEFT JOIN objects exact ON exact.bucket_name = e.bucket_name AND exact.path = object_key
),
files AS (
    SELECT request_id, count(*) FILTER (is_exact) AS n_attachments, count(size) AS n_readable,
        coalesce(sum(size), 0)::BIGINT AS attached_bytes
    FROM mails LEFT JOIN keys USING (request_id)
    GROUP BY request_id
    HAVING count(*) FILTER (is_found AND NOT is_exact) = 0
),
forms AS (
    SELECT '[\w.!#$%&''*+/=?^`{|}~-]+@[A-Za-z0-9.-]+' AS address,
        address || '|[^<>]*<' || address || '>' AS mailbox
)
SELECT request_id,
    CASE
        WHEN regexp_full_match(sender, mailbox) IS NOT TRUE THEN 'bad_sender'
        WHEN recipients = [] THEN 'no_recipient'
        WHEN [r FOR r IN recipients IF regexp_full_match(r, mailbox)] <> recipients
            THEN 'bad_recipient'
        WHEN n_readable < n_attachments THEN 'unreadable_attachment'
        ELSE 'sent'
    END AS outcome,
    len(recipients)::INT AS n_recipients, n_attachments::INT AS n_attachments, attached_bytes
FROM mails JOIN files USING (request_id), forms
