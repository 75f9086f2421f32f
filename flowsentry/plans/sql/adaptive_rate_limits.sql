WITH RECURSIVE rates AS (
    SELECT server_ip, rate::DOUBLE AS rate FROM readings WHERE metric = 'traffic' AND isfinite(rate)
),
peeled(server_ip, rounds, total, kept, usual_rate, rate_limit, highest) AS (
    SELECT server_ip, 1, count(*), count(*), avg(rate), avg(rate) + 3 * stddev_pop(rate), max(rate)
    FROM rates
    GROUP BY server_ip
    UNION ALL
    SELECT
        server_ip, rounds + 1, total,
        count(*), avg(rate), avg(rate) + 3 * stddev_pop(rate), max(rate)
    FROM peeled JOIN rates USING (server_ip)
    WHERE highest > rate_limit AND rate <= rate_limit
    GROUP BY server_ip, rounds, total
)
SELECT
    server_ip,
    coalesce(rounds, 0) AS rounds,
    coalesce(kept, 0) AS kept,
    coalesce(total - kept, 0) AS dropped,
    usual_rate,
    rate_limit
FROM servers LEFT JOIN (FROM peeled WHERE highest <= rate_limit) USING (server_ip)
