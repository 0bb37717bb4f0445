WITH entries AS (
    SELECT manifest_name, entry_no::INT AS entry_no, e.*
    FROM (
        SELECT manifest_name, unnest(table_list) AS e,
            generate_subscripts(table_list, 1) AS entry_no
        FROM manifests
    )
)
SELECT manifest_name, entry_no, full_load_flag,
    source_db || '.' || source_schema || '.' || source_tname AS source,
    replace(target_db, '{{ENV}}', 'PROD') || '.' || target_schema || '.' || target_tname AS target,
    CASE
        WHEN trim(primary_key, ' ') <> ''
            THEN [trim(piece, ' ') FOR piece IN string_split(primary_key, ',')]
        ELSE []
    END AS key_columns,
    CASE
        WHEN full_load_flag = 'Y' OR load_type = 'full' THEN 'full'
        WHEN load_type = 'append' THEN 'incremental'
        ELSE 'skip'
    END AS mode
FROM (SELECT *, unnest(['N', 'Y']) AS full_load_flag FROM entries)
