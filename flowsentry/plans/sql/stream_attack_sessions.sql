WITH attacks AS (
    SELECT
        *,
        event_time - lag(event_time) OVER (
            PARTITION BY src_ip, dst_ip ORDER BY event_time
        ) > INTERVAL 300 SECOND AS opens
    FROM timed
    WHERE is_attack AND src_ip IS NOT NULL AND dst_ip IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY src_ip, dst_ip ORDER BY event_time) AS nth
    FROM attacks
)
SELECT
    src_ip,
    dst_ip,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    count(*) AS attacks,
    count(DISTINCT prediction)::INTEGER AS attack_kinds
FROM numbered
GROUP BY src_ip, dst_ip, nth
