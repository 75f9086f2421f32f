WITH kinds AS (
    SELECT src_ip, predicted_label AS main_attack
    FROM verdicts
    WHERE is_attack AND predicted_label IS NOT NULL
    GROUP BY src_ip, prediction, predicted_label
    QUALIFY row_number() OVER (PARTITION BY src_ip ORDER BY count(*) DESC, prediction) = 1
),
peaks AS (
    SELECT src_ip, max(sent) / 5 AS peak_per_sec
    FROM (SELECT src_ip, window_start, count(*) AS sent FROM timed GROUP BY ALL)
    GROUP BY src_ip
)
SELECT
    src_ip,
    count(*) AS flows,
    count(*) FILTER (is_attack) AS attacks,
    count(DISTINCT dst_ip) AS destinations,
    main_attack,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen,
    peak_per_sec
FROM verdicts LEFT JOIN kinds USING (src_ip) LEFT JOIN peaks USING (src_ip)
WHERE src_ip IS NOT NULL
GROUP BY ALL
