WITH newest AS (
    FROM readings
    QUALIFY rank() OVER (PARTITION BY metric ORDER BY taken_at DESC, snapshot_id DESC) = 1
)
SELECT
    server_ip,
    slot,
    attack.taken_at AS attack_taken_at,
    attack.rate AS attacks_per_sec,
    traffic.taken_at AS traffic_taken_at,
    traffic.rate AS traffic_per_sec,
    coalesce(traffic.rate > 300 AND NOT isnan(traffic.rate), false) AS over_limit
FROM servers
LEFT JOIN (FROM newest WHERE metric = 'attack') AS attack USING (server_ip)
LEFT JOIN (FROM newest WHERE metric = 'traffic') AS traffic USING (server_ip)
