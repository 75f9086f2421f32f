WITH trials AS (
    SELECT *, date_trunc('hour', event_time) AS hour_start
    FROM timed LEFT JOIN traffic_classes ON class_name = flow_label,
        (VALUES (1), (10), (100), (1000)) AS rules(min_attacks)
    WHERE src_ip IS NOT NULL
),
offences AS (
    SELECT min_attacks, src_ip, hour_start
    FROM trials
    GROUP BY ALL
    HAVING count(*) FILTER (is_attack) >= min_attacks
),
blocks AS (
    SELECT DISTINCT min_attacks, src_ip, hour_start + to_hours(later) AS hour_start, true AS blocked
    FROM offences, generate_series(1, 24) AS hours(later)
)
SELECT
    min_attacks,
    event_time::DATE AS event_date,
    count(*) FILTER (class_index <> 0) AS hostile_flows,
    count(*) FILTER (class_index <> 0 AND blocked) AS hostile_stopped,
    count(*) FILTER (class_index = 0) AS benign_flows,
    count(*) FILTER (class_index = 0 AND blocked) AS benign_lost,
    hostile_stopped / nullif(hostile_flows, 0) AS stopped_share,
    benign_lost / nullif(benign_flows, 0) AS lost_share
FROM trials LEFT JOIN blocks USING (min_attacks, src_ip, hour_start)
GROUP BY min_attacks, event_date
