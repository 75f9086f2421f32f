WITH records AS (
    SELECT
        message_id,
        coalesce(max(value) FILTER (name = 'bwd_pkt_len_min'), 0) AS bwd_pkt_len_min,
        coalesce(max(value) FILTER (name = 'subflow_fwd_byts'), 0) AS subflow_fwd_byts,
        coalesce(max(value) FILTER (name = 'totlen_fwd_pkts'), 0) AS totlen_fwd_pkts,
        coalesce(max(value) FILTER (name = 'fwd_pkt_len_mean'), 0) AS fwd_pkt_len_mean,
        coalesce(max(value) FILTER (name = 'bwd_pkt_len_std'), 0) AS bwd_pkt_len_std,
        coalesce(max(value) FILTER (name = 'flow_iat_mean'), 0) AS flow_iat_mean,
        coalesce(max(value) FILTER (name = 'fwd_iat_min'), 0) AS fwd_iat_min,
        coalesce(max(value) FILTER (name = 'flow_duration'), 0) AS flow_duration,
        coalesce(max(value) FILTER (name = 'flow_iat_std'), 0) AS flow_iat_std,
        coalesce(max(value) FILTER (name = 'active_min'), 0) AS active_min,
        coalesce(max(value) FILTER (name = 'active_mean'), 0) AS active_mean,
        coalesce(max(value) FILTER (name = 'bwd_iat_mean'), 0) AS bwd_iat_mean,
        coalesce(max(value) FILTER (name = 'fwd_iat_mean'), 0) AS fwd_iat_mean,
        coalesce(max(value) FILTER (name = 'init_fwd_win_byts'), 0) AS init_fwd_win_byts,
        coalesce(max(value) FILTER (name = 'fwd_psh_flags'), 0) AS fwd_psh_flags,
        coalesce(max(value) FILTER (name = 'syn_flag_cnt'), 0) AS syn_flag_cnt,
        coalesce(max(value) FILTER (name = 'fwd_pkts_s'), 0) AS fwd_pkts_s,
        coalesce(max(value) FILTER (name = 'init_bwd_win_byts'), 0) AS init_bwd_win_byts,
        coalesce(max(value) FILTER (name = 'bwd_pkts_s'), 0) AS bwd_pkts_s,
        coalesce(max(value) FILTER (name = 'psh_flag_cnt'), 0) AS psh_flag_cnt,
        coalesce(max(value) FILTER (name = 'pkt_size_avg'), 0) AS pkt_size_avg,
        max(cell) FILTER (name = 'flow_label') AS flow_label,
        max(cell) FILTER (name = 'src_ip') AS src_ip,
        max(cell) FILTER (name = 'dst_ip') AS dst_ip,
        max(cell) FILTER (name = 'flow_time') AS flow_time
    FROM message_cells
    GROUP BY message_id
)
SELECT
    message_id,
    body IS NOT NULL AS readable,
    records.* EXCLUDE (message_id),
    CASE WHEN regexp_full_match(flow_time, (SELECT flow_time FROM patterns))
        THEN try_strptime(flow_time, '%d/%m/%Y %H:%M:%S')
    END AS event_time
FROM objects LEFT JOIN records USING (message_id)
