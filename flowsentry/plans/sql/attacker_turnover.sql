WITH days AS (
    SELECT
        src_ip,
        written_at::DATE AS written_date,
        count(*) AS attacks,
        written_date = min(written_date) OVER (PARTITION BY src_ip) AS is_first
    FROM verdicts
    WHERE is_attack AND src_ip IS NOT NULL
    GROUP BY src_ip, written_date
)
SELECT
    today.written_date,
    count(*) AS attackers,
    count(*) FILTER (today.is_first) AS first_time,
    count(yesterday.src_ip) AS continuing,
    attackers - first_time - continuing AS returned,
    sum(today.attacks)::BIGINT AS attacks,
    coalesce(sum(today.attacks) FILTER (today.is_first), 0) / sum(today.attacks) AS first_time_share
FROM days AS today
LEFT JOIN days AS yesterday
    ON yesterday.src_ip = today.src_ip AND yesterday.written_date + 1 = today.written_date
GROUP BY today.written_date
