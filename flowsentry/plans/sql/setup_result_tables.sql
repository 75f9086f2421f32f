WITH loads(table_name, offered, refused, stored) AS (
    SELECT
        'all_predictions',
        count(*),
        count(*) FILTER (flow_time IS NULL OR src_ip IS NULL OR dst_ip IS NULL),
        (SELECT count(*) FROM kept)
    FROM prediction_log
    UNION ALL
    SELECT 'count_attack', count(*), 0, count(DISTINCT snapshot_id) FROM attack_snapshots
    UNION ALL
    SELECT 'count_traffic', count(*), 0, count(DISTINCT snapshot_id) FROM traffic_snapshots
    UNION ALL
    SELECT 'pred_accuracy', 0, 0, 0
)
SELECT table_name, offered, refused, offered - refused - stored AS overwritten, stored FROM loads
