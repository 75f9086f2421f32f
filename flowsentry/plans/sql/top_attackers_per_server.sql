SELECT
    server_ip,
    event_time::DATE AS event_date,
    row_number() OVER (
        PARTITION BY server_ip, event_date ORDER BY count(*) DESC, src_ip
    )::INTEGER AS attacker_rank,
    src_ip,
    count(*) AS attacks,
    attacks / sum(attacks) OVER (PARTITION BY server_ip, event_date) AS attack_share,
    min(event_time) AS first_attack_at,
    max(event_time) AS last_attack_at
FROM listed
WHERE is_attack AND src_ip IS NOT NULL
GROUP BY server_ip, event_date, src_ip
QUALIFY attacker_rank <= 10
