SELECT
    window_start,
    dst_ip,
    count(*) AS flows,
    count(*) FILTER (is_attack) AS attacks,
    flows / 5 AS traffic_per_sec,
    attacks / 5 AS attacks_per_sec,
    traffic_per_sec > 300 AS over_limit
FROM timed
GROUP BY window_start, dst_ip
