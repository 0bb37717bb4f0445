WITH runs AS (SELECT * FROM job_runs WHERE job_name = 'retail-core-prod'),
successes AS (SELECT * FROM runs WHERE state = 'SUCCEEDED'),
loads AS (
    SELECT stamp, (
        SELECT run_id FROM runs
        WHERE started_on <= stamp AND (completed_on IS NULL OR stamp <= completed_on)
        ORDER BY started_on DESC, run_id DESC LIMIT 1
    ) AS run_id
    FROM (SELECT DISTINCT _load_timestamp AS stamp FROM stg_stock_moves)
),
reads AS (
    SELECT coalesce(
            (SELECT max(stamp) FROM loads WHERE run_id = s.run_id),
            greatest(started_on, completed_on)
        ) AS read_at,
        CASE WHEN incremental_date <> 'N' THEN try_cast(incremental_date AS TIMESTAMP) ELSE (
            SELECT coalesce(date_trunc('second', max(started_on)), TIMESTAMP '2024-01-01')
            FROM successes WHERE run_id <> s.run_id AND completed_on <= s.started_on
        ) END AS begin_time,
        full_load_flag = 'Y' AS in_full
    FROM successes s
    UNION ALL
    SELECT TIMESTAMP '9999-12-31',
        coalesce(date_trunc('second', max(started_on)), TIMESTAMP '2024-01-01'), false
    FROM successes
),
usable AS (SELECT * FROM reads WHERE begin_time IS NOT NULL),
moves AS (
    SELECT date_trunc('second', moved_at) AS changed, (
            SELECT first(begin_time ORDER BY read_at, begin_time) FROM usable
            WHERE read_at >= posted_at
        ) AS begin_time,
        NOT EXISTS (
            SELECT 1 FROM usable u
            WHERE read_at >= posted_at AND (in_full OR moved_at >= u.begin_time)
        ) AS is_missed
    FROM stock_moves
    WHERE moved_at IS NOT NULL AND posted_at IS NOT NULL
)
SELECT begin_time, count(changed) AS rows_arrived, count(*) FILTER (is_missed) AS rows_missed,
    coalesce(max(epoch_us(begin_time) - epoch_us(changed)) FILTER (is_missed) // 1000000, 0)
        AS overlap_seconds
FROM (SELECT DISTINCT begin_time FROM usable) LEFT JOIN moves USING (begin_time)
GROUP BY begin_time
