SELECT
    coalesce(dst_ip, server_ip) AS dst_ip,
    server_ip IS NOT NULL AS listed,
    count(write_id) AS flows,
    count(*) FILTER (prediction <> 0) AS attacks,
    count(write_id) - count(prediction) AS unscored,
    attacks / nullif(flows, 0) AS attack_share
FROM prediction_log FULL JOIN servers ON server_ip = dst_ip
GROUP BY 1, 2
