WITH entries AS (
    SELECT manifest_name, entry_no::INT AS entry_no, e.*
    FROM (
        SELECT manifest_name, unnest(table_list) AS e,
            generate_subscripts(table_list, 1) AS entry_no
        FROM manifests
    )
),
named AS (
    SELECT *,
        [source_db, source_schema, source_tname] AS sources,
        [replace(target_db, '{{ENV}}', 'PROD'), target_schema, target_tname] AS targets,
        [lower(trim(piece, ' ')) FOR piece IN string_split(primary_key, ',')] AS pieces
    FROM entries
),
problems AS (
    SELECT *, 'unknown_load_type' AS problem FROM named
    WHERE load_type IS NULL OR load_type NOT IN ('full', 'append')
    UNION ALL
    SELECT *, 'missing_name' FROM named
    WHERE len([name FOR name IN sources || targets IF trim(name, ' ') <> '']) < 6
    UNION ALL
    SELECT *, 'missing_cdc_column' FROM named
    WHERE load_type = 'append' AND coalesce(trim(cdc_column, ' '), '') = ''
    UNION ALL
    SELECT *, 'negative_lookback' FROM named WHERE lookback_days < 0
    UNION ALL
    SELECT *, 'bad_key' FROM named
    WHERE trim(primary_key, ' ') <> ''
        AND (list_contains(pieces, '') OR list_unique(pieces) < len(pieces))
    UNION ALL
    SELECT *, 'unresolved_placeholder' FROM named
    WHERE len([name FOR name IN targets IF contains(name, '{{')]) > 0
    UNION ALL
    SELECT *, 'shared_target' FROM named
    WHERE len([name FOR name IN targets IF trim(name, ' ') <> '']) = 3
    QUALIFY count(*) OVER (PARTITION BY [lower(name) FOR name IN targets]) > 1
)
SELECT manifest_name, entry_no, problem FROM problems
