WITH days AS (
    SELECT
        written_at::DATE AS written_date,
        class_name,
        count(*) FILTER (flow_label = class_name) AS actual,
        count(*) FILTER (prediction = class_index) AS predicted,
        count(*) FILTER (flow_label = class_name AND prediction = class_index) AS correct,
        correct / nullif(predicted, 0) AS class_precision,
        correct / nullif(actual, 0) AS class_recall,
        2 * correct / nullif(actual + predicted, 0) AS f1
    FROM prediction_log, traffic_classes
    WHERE flow_label IS NOT NULL
    GROUP BY written_date, class_name
)
SELECT today.*, earlier.class_recall AS previous_recall
FROM days AS today
LEFT JOIN days AS earlier
    ON earlier.class_name = today.class_name AND earlier.written_date = today.written_date - 1
