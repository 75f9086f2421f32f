SELECT
    flow_id,
    max(value) FILTER (name = 'bwd_pkt_len_min') AS bwd_pkt_len_min,
    max(value) FILTER (name = 'subflow_fwd_byts') AS subflow_fwd_byts,
    max(value) FILTER (name = 'totlen_fwd_pkts') AS totlen_fwd_pkts,
    max(value) FILTER (name = 'fwd_pkt_len_mean') AS fwd_pkt_len_mean,
    max(value) FILTER (name = 'bwd_pkt_len_std') AS bwd_pkt_len_std,
    max(value) FILTER (name = 'flow_iat_mean') AS flow_iat_mean,
    max(value) FILTER (name = 'fwd_iat_min') AS fwd_iat_min,
    max(value) FILTER (name = 'flow_duration') AS flow_duration,
    max(value) FILTER (name = 'flow_iat_std') AS flow_iat_std,
    max(value) FILTER (name = 'active_min') AS active_min,
    max(value) FILTER (name = 'active_mean') AS active_mean,
    max(value) FILTER (name = 'bwd_iat_mean') AS bwd_iat_mean,
    max(value) FILTER (name = 'fwd_iat_mean') AS fwd_iat_mean,
    max(value) FILTER (name = 'init_fwd_win_byts') AS init_fwd_win_byts,
    max(value) FILTER (name = 'fwd_psh_flags') AS fwd_psh_flags,
    max(value) FILTER (name = 'syn_flag_cnt') AS syn_flag_cnt,
    max(value) FILTER (name = 'fwd_pkts_s') AS fwd_pkts_s,
    max(value) FILTER (name = 'init_bwd_win_byts') AS init_bwd_win_byts,
    max(value) FILTER (name = 'bwd_pkts_s') AS bwd_pkts_s,
    max(value) FILTER (name = 'psh_flag_cnt') AS psh_flag_cnt,
    max(value) FILTER (name = 'pkt_size_avg') AS pkt_size_avg,
    nullif(max(flow_label), '') AS flow_label,
    (21 - count(value))::INTEGER AS bad_cells
FROM training_cells
GROUP BY flow_id
