WITH lags AS (
    SELECT
        date_trunc('hour', written_at) AS hour_start,
        (epoch_us(written_at) - epoch_us(event_time)) / 1e6 AS seconds,
        row_number() OVER (PARTITION BY hour_start ORDER BY seconds NULLS LAST) AS place,
        count(seconds) OVER (PARTITION BY hour_start) AS n
    FROM verdicts
)
SELECT
    hour_start,
    count(*) AS writes,
    count(*) - count(seconds) AS invalid_times,
    count(*) FILTER (seconds < 0) AS early,
    count(*) FILTER (seconds > 10) AS late,
    max(seconds) FILTER (place = (n + 1) // 2) AS p50_lag,
    max(seconds) FILTER (place = (99 * n + 99) // 100) AS p99_lag,
    max(seconds) AS max_lag
FROM lags
GROUP BY hour_start
