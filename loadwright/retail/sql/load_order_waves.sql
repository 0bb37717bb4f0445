WITH RECURSIVE entries AS (
    SELECT manifest_name, entry_no::INT AS entry_no, e.*
    FROM (
        SELECT manifest_name, unnest(table_list) AS e,
            generate_subscripts(table_list, 1) AS entry_no
        FROM manifests
    )
),
links AS (
    SELECT DISTINCT
        lower(source_db || '.' || source_schema || '.' || source_tname) AS source,
        lower(
            replace(target_db, '{{ENV}}', 'PROD') || '.' || target_schema || '.' || target_tname
        ) AS target
    FROM entries
    WHERE load_type IN ('full', 'append') AND source IS NOT NULL AND target IS NOT NULL
),
names AS (SELECT source AS name FROM links UNION SELECT target FROM links),
paths AS (
    SELECT source, target FROM links
    UNION
    SELECT p.source, l.target FROM paths p JOIN links l ON l.source = p.target
),
stuck AS (
    SELECT target AS name FROM paths
    WHERE source IN (SELECT source FROM paths WHERE source = target)
),
depths AS (
    SELECT name, 0 AS depth FROM names WHERE name NOT IN (SELECT target FROM links)
    UNION
    SELECT target, depth + 1 FROM depths JOIN links ON source = name
    WHERE target NOT IN (SELECT name FROM stuck)
)
SELECT name AS table_name,
    (SELECT count(*) FROM links WHERE target = n.name) AS n_sources,
    (SELECT max(depth) FROM depths d WHERE d.name = n.name) AS wave,
    name IN (SELECT name FROM stuck) AS blocked
FROM names n
