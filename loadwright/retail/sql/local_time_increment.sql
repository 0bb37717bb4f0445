WITH begin_time AS (
    SELECT coalesce(date_trunc('second', max(started_on)), TIMESTAMP '2024-01-01') AS t
    FROM job_runs
    WHERE job_name = 'retail-core-prod' AND state = 'SUCCEEDED'
),
zoned AS (
    SELECT *,
        (SELECT t FROM begin_time) AT TIME ZONE 'UTC' AT TIME ZONE CASE market
            WHEN 'east' THEN 'America/New_York'
            WHEN 'west' THEN 'America/Los_Angeles'
            WHEN 'europe' THEN 'Europe/Paris'
            WHEN 'asia' THEN 'Asia/Tokyo'
            ELSE 'UTC'
        END AS local_begin
    FROM till_lines
)
SELECT *, TIMESTAMP '2024-03-02 06:00:00' AS _load_timestamp FROM zoned WHERE sold_at >= local_begin
