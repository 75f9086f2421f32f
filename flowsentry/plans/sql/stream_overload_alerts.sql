WITH changes AS (
    FROM readings
    WHERE metric = 'traffic' AND NOT isnan(rate)
    QUALIFY (rate > 300) <> lag(rate > 300, 1, false) OVER (
        PARTITION BY server_ip ORDER BY taken_at, snapshot_id
    )
)
SELECT
    server_ip,
    snapshot_id,
    taken_at,
    rate,
    CASE WHEN rate > 300 THEN 'raised' ELSE 'cleared' END AS alert,
    CASE WHEN rate <= 300 THEN
        epoch(taken_at - lag(taken_at) OVER (PARTITION BY server_ip ORDER BY taken_at, snapshot_id))
    END AS overloaded_seconds
FROM changes
