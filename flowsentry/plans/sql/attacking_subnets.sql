WITH addressed AS (
    SELECT
        *,
        string_split(src_ip, '.') AS octets,
        bool_or(is_attack) OVER (PARTITION BY src_ip) AS is_attacker
    FROM verdicts
    WHERE regexp_full_match(src_ip, '(0|[1-9]\d{0,2})(\.(0|[1-9]\d{0,2})){3}')
)
SELECT
    array_to_string(octets[1:3], '.') || '.0/24' AS subnet,
    count(*) AS flows,
    count(*) FILTER (is_attack) AS attacks,
    count(DISTINCT src_ip)::INTEGER AS sources,
    (count(DISTINCT src_ip) FILTER (is_attack))::INTEGER AS attackers,
    count(*) FILTER (NOT is_attacker) AS bystander_flows,
    attacks / flows AS attack_share
FROM addressed
WHERE list_max(try_cast(octets AS INTEGER[])) <= 255
GROUP BY subnet
HAVING attacks > 0
