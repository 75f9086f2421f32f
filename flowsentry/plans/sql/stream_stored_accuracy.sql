WITH hours AS (
    SELECT DISTINCT date_trunc('hour', written_at) + INTERVAL 1 HOUR AS hour_end FROM prediction_log
),
lifetimes AS (
    SELECT
        *,
        lead(written_at, 1, 'infinity') OVER (
            PARTITION BY flow_time, src_ip, dst_ip ORDER BY written_at, write_id
        ) AS replaced_at
    FROM verdicts
    WHERE flow_time IS NOT NULL AND src_ip IS NOT NULL AND dst_ip IS NOT NULL
)
SELECT
    hour_end,
    row_number() OVER (PARTITION BY hour_end ORDER BY count(*) DESC, flow_label)::INT AS label_rank,
    flow_label,
    count(*) AS stored,
    count(*) FILTER (is_correct) AS correct,
    round_even(1000 * correct / stored, 0) / 10 AS accuracy_pct
FROM hours JOIN lifetimes ON written_at < hour_end AND replaced_at >= hour_end
WHERE flow_label IS NOT NULL
GROUP BY hour_end, flow_label
QUALIFY label_rank <= 6
