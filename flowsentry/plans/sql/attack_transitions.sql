WITH
beginnings AS (
    SELECT src_ip, event_time::DATE AS day, prediction, predicted_label, min(event_time) AS began
    FROM timed
    WHERE is_attack AND src_ip IS NOT NULL AND predicted_label IS NOT NULL
    GROUP BY ALL
),
steps AS (
    SELECT
        predicted_label AS attack,
        lead(predicted_label) OVER in_day AS next_attack,
        date_diff('second', began, lead(began) OVER in_day) AS seconds
    FROM beginnings
    WINDOW in_day AS (PARTITION BY src_ip, day ORDER BY began, prediction)
)
SELECT
    attack, next_attack,
    count(*) AS cases,
    avg(seconds) AS mean_seconds_between,
    count(*) / sum(count(*)) OVER (PARTITION BY attack) AS share
FROM steps
GROUP BY attack, next_attack
