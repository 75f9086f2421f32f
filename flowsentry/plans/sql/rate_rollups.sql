WITH windows AS (
    SELECT
        window_start,
        coalesce(server_ip, 'all') AS scope,
        count(*) AS flows,
        count(*) FILTER (is_attack) AS attacks
    FROM listed
    GROUP BY window_start, ROLLUP (server_ip)
)
SELECT
    grain,
    date_trunc(grain, window_start) AS period_start,
    scope,
    sum(flows)::BIGINT AS flows,
    sum(attacks)::BIGINT AS attacks,
    sum(flows) / seconds AS traffic_per_sec,
    sum(attacks) / seconds AS attacks_per_sec,
    max(flows) / 5 AS peak_per_sec
FROM windows, (VALUES ('minute', 60), ('hour', 3600), ('day', 86400)) AS grains(grain, seconds)
GROUP BY grain, seconds, period_start, scope
