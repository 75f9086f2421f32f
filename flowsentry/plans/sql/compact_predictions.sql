WITH stored AS (
    SELECT
        event_time::DATE AS event_date,
        count(*) FILTER (is_past) AS folded_rows,
        count(DISTINCT (flow_time, src_ip, dst_ip)) FILTER (is_past) AS base_rows,
        count(*) FILTER (NOT is_past) AS pending_rows
    FROM (SELECT *, written_at::DATE < max(written_at::DATE) OVER () AS is_past FROM verdicts)
    WHERE flow_time IS NOT NULL AND src_ip IS NOT NULL AND dst_ip IS NOT NULL
    GROUP BY event_date
)
SELECT stored.*, count(*) AS visible_rows, count(*) FILTER (is_attack) AS visible_attacks
FROM stored JOIN kept ON event_time::DATE IS NOT DISTINCT FROM event_date
GROUP BY ALL
