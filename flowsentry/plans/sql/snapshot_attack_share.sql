WITH pairs AS (
    SELECT snapshot_id, attack_snapshot_id
    FROM traffic_snapshots AS traffic
    ASOF JOIN (
        SELECT taken_at, max(snapshot_id) AS attack_snapshot_id FROM attack_snapshots GROUP BY ALL
    ) AS attack ON traffic.taken_at >= attack.taken_at
    WHERE attack.taken_at >= traffic.taken_at - INTERVAL 1 SECOND
)
SELECT
    traffic.snapshot_id,
    traffic.server_ip,
    traffic.taken_at,
    attack_snapshot_id,
    traffic.rate AS traffic_per_sec,
    attack.rate AS attacks_per_sec,
    attack.rate::DOUBLE / nullif(traffic.rate::DOUBLE, 0) AS attack_share
FROM (FROM readings WHERE metric = 'traffic') AS traffic
LEFT JOIN pairs USING (snapshot_id)
LEFT JOIN (FROM readings WHERE metric = 'attack') AS attack
    ON attack.snapshot_id = attack_snapshot_id AND attack.server_ip = traffic.server_ip
