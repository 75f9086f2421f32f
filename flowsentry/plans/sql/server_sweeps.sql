WITH moments AS (
    SELECT DISTINCT
        src_ip,
        event_time,
        count(DISTINCT server_ip) OVER (
            PARTITION BY src_ip ORDER BY event_time
            RANGE BETWEEN INTERVAL 59 SECOND PRECEDING AND CURRENT ROW
        ) AS reach
    FROM (SELECT DISTINCT src_ip, event_time, server_ip FROM listed WHERE src_ip IS NOT NULL)
)
SELECT
    src_ip,
    max(reach)::INTEGER AS max_reach,
    min(event_time) AS first_sweep_at,
    max(event_time) AS last_sweep_at,
    count(*) AS sweep_moments
FROM moments
WHERE reach >= 10
GROUP BY src_ip
