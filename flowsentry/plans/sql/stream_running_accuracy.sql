SELECT
    flow_label, flows, correct, accuracy_pct,
    CASE WHEN flows_rank <= 6 THEN flows_rank END AS top_rank
FROM label_totals
