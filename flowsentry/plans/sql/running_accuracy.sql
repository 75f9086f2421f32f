SELECT
    flow_label,
    window_start,
    count(*) AS flows,
    count(*) FILTER (is_correct) AS correct,
    (sum(flows) OVER so_far)::BIGINT AS running_flows,
    (sum(correct) OVER so_far)::BIGINT AS running_correct,
    running_correct / running_flows AS running_accuracy
FROM timed
WHERE flow_label IS NOT NULL
GROUP BY flow_label, window_start
WINDOW so_far AS (PARTITION BY flow_label ORDER BY window_start)
