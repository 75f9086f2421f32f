WITH minutes AS (
    SELECT server_ip, date_trunc('minute', event_time) AS minute_start, count(*) AS flows
    FROM listed
    GROUP BY ALL
),
sums AS (
    SELECT
        *,
        coalesce(sum(flows) OVER hour_before, 0) AS total,
        60 * coalesce(sum(flows * flows) OVER hour_before, 0) - total * total AS spread,
        60 * flows - total AS excess
    FROM minutes
    WINDOW hour_before AS (
        PARTITION BY server_ip ORDER BY minute_start
        RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    )
)
SELECT
    server_ip,
    minute_start,
    flows,
    total / 60 AS baseline_mean,
    sqrt(spread) / 60 AS baseline_stddev,
    flows >= 10 AND excess > 0 AND excess * excess > 9 * spread AS spike
FROM sums
