WITH attacks AS (
    SELECT
        date_trunc('hour', event_time) AS hour_start, server_ip, predicted_label,
        count(*) OVER (PARTITION BY window_start, server_ip, predicted_label) AS in_window,
        count(*) OVER (PARTITION BY hour_start, server_ip) AS in_hour
    FROM listed
    WHERE is_attack
)
SELECT
    hour_start, server_ip, predicted_label,
    count(*) AS attacks,
    max(in_window) / 5 AS peak_per_sec,
    count(*) / max(in_hour) AS share
FROM attacks
GROUP BY ALL
