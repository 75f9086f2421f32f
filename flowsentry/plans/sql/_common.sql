WITH
titles(title, name, is_feature) AS (
    VALUES
        ('Bwd Pkt Len Min', 'bwd_pkt_len_min', true),
        ('Subflow Fwd Byts', 'subflow_fwd_byts', true),
        ('TotLen Fwd Pkts', 'totlen_fwd_pkts', true),
        ('Fwd Pkt Len Mean', 'fwd_pkt_len_mean', true),
        ('Bwd Pkt Len Std', 'bwd_pkt_len_std', true),
        ('Flow IAT Mean', 'flow_iat_mean', true),
        ('Fwd IAT Min', 'fwd_iat_min', true),
        ('Flow Duration', 'flow_duration', true),
        ('Flow IAT Std', 'flow_iat_std', true),
        ('Active Min', 'active_min', true),
        ('Active Mean', 'active_mean', true),
        ('Bwd IAT Mean', 'bwd_iat_mean', true),
        ('Fwd IAT Mean', 'fwd_iat_mean', true),
        ('Init Fwd Win Byts', 'init_fwd_win_byts', true),
        ('Fwd PSH Flags', 'fwd_psh_flags', true),
        ('SYN Flag Cnt', 'syn_flag_cnt', true),
        ('Fwd Pkts/s', 'fwd_pkts_s', true),
        ('Init Bwd Win Byts', 'init_bwd_win_byts', true),
        ('Bwd Pkts/s', 'bwd_pkts_s', true),
        ('PSH Flag Cnt', 'psh_flag_cnt', true),
        ('Pkt Size Avg', 'pkt_size_avg', true),
        ('Label', 'flow_label', false),
        ('Source', 'src_ip', false),
        ('Destination', 'dst_ip', false),
        ('Timestamp', 'flow_time', false)
),
patterns(decimal_number, flow_time) AS (
    VALUES (
        '[\s\v]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\v]*',
        '\d\d/\d\d/\d\d\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
    )
),
verdicts AS (
    SELECT
        log.*,
        CASE WHEN regexp_full_match(flow_time, (SELECT flow_time FROM patterns))
            THEN try_strptime(flow_time, '%d/%m/%Y %H:%M:%S')
        END AS event_time,
        class_name AS predicted_label,
        coalesce(prediction <> 0, false) AS is_attack,
        coalesce(class_name = flow_label, false) AS is_correct
    FROM prediction_log AS log
    LEFT JOIN traffic_classes ON class_index = prediction
),
timed AS (
    SELECT *, time_bucket(INTERVAL 5 SECOND, event_time) AS window_start
    FROM verdicts
    WHERE event_time IS NOT NULL
),
listed AS (
    SELECT * FROM timed JOIN servers ON server_ip = dst_ip
),
kept AS (
    SELECT *
    FROM verdicts
    WHERE flow_time IS NOT NULL AND src_ip IS NOT NULL AND dst_ip IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY flow_time, src_ip, dst_ip ORDER BY written_at DESC, write_id DESC
    ) = 1
),
label_totals AS (
    SELECT
        flow_label,
        count(*) AS flows,
        count(*) FILTER (is_correct) AS correct,
        round_even(1000 * correct / flows, 0) / 10 AS accuracy_pct,
        row_number() OVER (ORDER BY flows DESC, flow_label)::INTEGER AS flows_rank,
        row_number() OVER (ORDER BY correct DESC, flow_label)::INTEGER AS correct_rank
    FROM verdicts
    WHERE flow_label IS NOT NULL
    GROUP BY flow_label
),
snapshots AS (
    SELECT 'attack' AS metric, * FROM attack_snapshots
    UNION ALL
    SELECT 'traffic', * FROM traffic_snapshots
),
readings AS (
    SELECT
        metric, snapshot_id, server_ip, taken_at,
        [rate_a, rate_b, rate_c, rate_d, rate_e, rate_f, rate_g,
         rate_h, rate_i, rate_j, rate_k, rate_l, rate_m][ascii(slot) - ascii('a') + 1] AS rate
    FROM snapshots, servers
),
split_lines AS (
    SELECT
        *,
        replace(replace(coalesce(line_text, ''), chr(13), ''), chr(10), '') AS bare,
        string_split(bare, ',') AS fields,
        line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header
    FROM capture_lines
),
header_titles AS (
    SELECT file_id, titles.*, fields, nullif(list_position(fields, title), 0) AS place
    FROM split_lines, titles
    WHERE is_header
),
layouts AS (
    SELECT file_id, CASE WHEN count(place) = 25 THEN max(place) END AS fields_needed
    FROM header_titles
    GROUP BY file_id
),
data_lines AS (
    SELECT *, coalesce(len(fields) >= fields_needed, false) AS accepted
    FROM split_lines JOIN layouts USING (file_id)
    WHERE NOT is_header
),
capture_cells AS (
    SELECT
        file_id, line_no, title, name, is_feature,
        line.fields[place] AS cell,
        regexp_full_match(cell, decimal_number) AS is_decimal,
        CASE WHEN is_decimal AND isfinite(try_cast(cell AS DOUBLE))
            THEN try_cast(cell AS DOUBLE)
        END AS value
    FROM data_lines AS line JOIN header_titles USING (file_id), patterns
    WHERE accepted
),
training_cells AS (
    SELECT
        flow_id, flow_label, name,
        CASE WHEN regexp_full_match(cell, decimal_number) AND isfinite(try_cast(cell AS FLOAT))
            THEN try_cast(cell AS FLOAT)
        END AS value
    FROM (
        FROM training_flows
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (flow_id, flow_label))))
    ), patterns
),
objects AS (
    SELECT
        message_id,
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body
    FROM flow_messages
),
message_cells AS (
    SELECT
        message_id, name, is_feature,
        json_extract_string(body, '$."' || title || '"') AS cell,
        CASE WHEN regexp_full_match(cell, decimal_number) AND isfinite(try_cast(cell AS FLOAT))
            THEN try_cast(cell AS FLOAT)
        END AS value
    FROM objects, titles, patterns
    WHERE body IS NOT NULL
)
