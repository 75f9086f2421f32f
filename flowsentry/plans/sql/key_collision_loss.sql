SELECT
    own.flow_label,
    count(*) AS writes,
    count(*) FILTER (kept.write_id IS NULL) AS refused,
    count(*) FILTER (kept.write_id = own.write_id) AS stored,
    count(*) FILTER (kept.write_id <> own.write_id) AS overwritten,
    count(*) FILTER (own.prediction <> 0 AND kept.prediction = 0) AS hidden_attacks
FROM (SELECT DISTINCT * FROM prediction_log) AS own
LEFT JOIN kept USING (flow_time, src_ip, dst_ip)
GROUP BY own.flow_label
