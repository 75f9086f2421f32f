SELECT
    write_id, event_time, src_ip, dst_ip, flow_label, prediction, predicted_label,
    is_correct AS correct
FROM verdicts
WHERE is_attack
