WITH counted AS (
    SELECT
        flow_label,
        count(*) AS flows,
        count(*) / sum(count(*)) OVER () AS share,
        (row_number() OVER (ORDER BY count(*) DESC, flow_label) - 1)::INTEGER AS label_index
    FROM training_flows
    WHERE flow_label <> ''
    GROUP BY flow_label
)
SELECT counted.*, class_index, label_index IS NOT DISTINCT FROM class_index AS agrees
FROM counted LEFT JOIN traffic_classes ON class_name = flow_label
