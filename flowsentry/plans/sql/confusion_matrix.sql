SELECT
    flow_label,
    predicted_label,
    count(*) AS flows,
    flows / sum(flows) OVER (PARTITION BY flow_label) AS share_of_label,
    flows / sum(flows) OVER (PARTITION BY predicted_label) AS share_of_predicted
FROM verdicts
GROUP BY flow_label, predicted_label
