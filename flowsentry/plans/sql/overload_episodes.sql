WITH known AS (
    SELECT
        *,
        count(*) FILTER (rate <= 300) OVER in_order AS episode,
        lead(taken_at) OVER in_order AS next_at
    FROM readings
    WHERE metric = 'traffic' AND NOT isnan(rate)
    WINDOW in_order AS (PARTITION BY server_ip ORDER BY taken_at, snapshot_id)
)
SELECT
    server_ip,
    first(snapshot_id ORDER BY taken_at, snapshot_id) AS first_snapshot_id,
    min(taken_at) AS started_at,
    max(taken_at) AS last_seen_at,
    CASE WHEN count(next_at) = count(*) THEN max(next_at) END AS cleared_at,
    count(*) AS snapshots,
    max(rate) AS peak_rate
FROM known
WHERE rate > 300
GROUP BY server_ip, episode
