WITH busy AS (
    SELECT server_ip, window_start, count(*) / 5 AS rate FROM listed GROUP BY ALL
),
every_window AS (
    SELECT server_ip, event_date, event_date + to_seconds(5 * nth) AS window_start
    FROM (SELECT DISTINCT server_ip, window_start::DATE AS event_date FROM busy),
        range(17280) AS windows(nth)
),
days AS (
    SELECT
        server_ip,
        event_date,
        list_sort(list(coalesce(rate, 0))) AS rates,
        count(*) FILTER (rate IS NULL) AS idle,
        count(*) FILTER (rate > 300) AS overloaded
    FROM every_window LEFT JOIN busy USING (server_ip, window_start)
    GROUP BY server_ip, event_date
)
SELECT
    server_ip,
    event_date,
    rates[8640] AS p50,
    rates[16416] AS p95,
    rates[17108] AS p99,
    rates[17263] AS p999,
    rates[17280] AS peak,
    idle::INTEGER AS idle_windows,
    (5 * overloaded)::INTEGER AS seconds_over_limit
FROM days
