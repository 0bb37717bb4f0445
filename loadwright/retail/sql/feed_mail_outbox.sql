WITH objects AS (SELECT DISTINCT * FROM bucket_objects),
mails AS (SELECT DISTINCT * FROM feed_requests WHERE channel = 'mail'),
checked AS (
    SELECT request_id, key_no, object_key, count(path) > 0 AS found,
        count(*) FILTER (path = object_key) > 0 AS exact
    FROM (
        SELECT request_id, bucket_name, unnest(object_keys) AS object_key,
            generate_subscripts(object_keys, 1) AS key_no
        FROM mails
    ) e
    LEFT JOIN objects o ON o.bucket_name = e.bucket_name AND starts_with(path, object_key)
    GROUP BY ALL
),
files AS (
    SELECT request_id,
        CASE
            WHEN bool_or(found AND NOT exact) THEN 'failed'
            WHEN bool_or(found) THEN 'ready'
            ELSE 'no_data'
        END AS status,
        list(string_split(object_key, '/')[-1] ORDER BY key_no) FILTER (exact) AS attachments,
        CASE WHEN status = 'no_data' THEN 'Note: No data is available for todays feed, '
            || 'if you feel this is in error please contact us...... ' END AS note
    FROM mails LEFT JOIN checked USING (request_id)
    GROUP BY request_id
),
worded AS (
    SELECT * REPLACE (
        coalesce(note || coalesce(body_text, ''), body_text) AS body_text,
        coalesce(note || coalesce(body_html, ''), body_html) AS body_html
    )
    FROM mails JOIN files USING (request_id)
)
SELECT request_id, status, sender,
    coalesce(list_aggregate(recipients, 'string_agg', ', '), '') AS to_line,
    title, body_text, body_html,
    CASE WHEN body_text <> '' AND body_html <> '' THEN 'alternative' ELSE 'mixed' END AS subtype,
    coalesce(attachments, []) AS attachments
FROM worded
