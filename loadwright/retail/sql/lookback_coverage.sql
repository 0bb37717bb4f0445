WITH judged AS (
    SELECT market, modified_at, unnest([1, 2, 3, 5, 7, 14, 30]) AS lookback_days,
        received_at::DATE + (received_at::TIME > TIME '06:00:00')::INT AS first_run
    FROM till_lines
)
SELECT market, lookback_days,
    count(*) FILTER (modified_at >= first_run - lookback_days) AS n_caught,
    count(*) FILTER (modified_at < first_run - lookback_days) AS n_missed,
    count(*) FILTER (modified_at IS NULL OR first_run IS NULL) AS n_unknown,
    count(*) FILTER (modified_at >= DATE '2024-03-02' - lookback_days) AS next_batch_rows
FROM judged
GROUP BY ALL
