SELECT
    coalesce(sum(flows), 0)::BIGINT AS flows,
    coalesce(sum(correct), 0)::BIGINT AS correct,
    sum(correct) / sum(flows) AS accuracy,
    coalesce(sum(flows) FILTER (flows_rank <= 6), 0)::BIGINT AS top_flows,
    coalesce(sum(correct) FILTER (flows_rank <= 6), 0)::BIGINT AS top_correct,
    top_correct / nullif(top_flows, 0) AS top_accuracy,
    max(flows) / sum(flows) AS majority_share
FROM label_totals
