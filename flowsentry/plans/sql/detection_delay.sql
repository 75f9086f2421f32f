WITH hostile AS (
    SELECT
        *,
        event_time - lag(event_time) OVER (
            PARTITION BY src_ip, dst_ip, flow_label ORDER BY event_time
        ) > INTERVAL 300 SECOND AS opens
    FROM timed JOIN traffic_classes ON class_name = flow_label
    WHERE class_index <> 0 AND src_ip IS NOT NULL AND dst_ip IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (opens) OVER (
            PARTITION BY src_ip, dst_ip, flow_label ORDER BY event_time
        ) AS incident
    FROM hostile
),
flagged AS (
    SELECT
        *,
        min(event_time) FILTER (is_attack) OVER (
            PARTITION BY src_ip, dst_ip, flow_label, incident
        ) AS flagged_at
    FROM numbered
)
SELECT
    src_ip,
    dst_ip,
    flow_label,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    count(*) AS flows,
    flagged_at,
    date_diff('second', started_at, flagged_at) AS delay_seconds,
    count(*) FILTER (flagged_at IS NULL OR event_time < flagged_at) AS missed_before
FROM flagged
GROUP BY src_ip, dst_ip, flow_label, incident, flagged_at
