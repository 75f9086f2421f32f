SELECT flow_label, flows, correct, flows_rank, correct_rank, accuracy_pct
FROM label_totals
WHERE flows_rank <= 6 OR correct_rank <= 6
