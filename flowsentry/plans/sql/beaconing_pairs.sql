WITH moments AS (
    SELECT
        src_ip, dst_ip, event_time,
        bool_or(is_attack) AS flagged,
        epoch(event_time - lag(event_time) OVER same_day) AS pause
    FROM timed
    WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL
    GROUP BY src_ip, dst_ip, event_time
    WINDOW same_day AS (PARTITION BY src_ip, dst_ip, event_time::DATE ORDER BY event_time)
)
SELECT
    src_ip, dst_ip,
    event_time::DATE AS event_date,
    min(event_time) AS first_contact_at,
    count(*) AS contacts,
    count(*) FILTER (flagged) AS flagged_contacts,
    avg(pause) AS period_seconds,
    stddev_pop(pause) / avg(pause) AS jitter
FROM moments
GROUP BY src_ip, dst_ip, event_date
HAVING contacts >= 8 AND period_seconds >= 5 AND jitter <= 0.1
