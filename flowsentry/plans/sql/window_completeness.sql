WITH windows AS (
    SELECT window_start, count(*) AS flows FROM timed GROUP BY window_start
),
seen AS (
    SELECT window_start, slot, bool_or(is_attack) AS attacked FROM listed GROUP BY ALL
)
SELECT
    window_start,
    flows,
    count(attacked)::INTEGER AS servers_with_traffic,
    (count(*) FILTER (attacked))::INTEGER AS servers_with_attacks,
    coalesce(string_agg(slot, '' ORDER BY slot) FILTER (attacked IS NULL), '') AS silent_slots,
    servers_with_attacks = count(*) AS complete
FROM (FROM windows, servers) LEFT JOIN seen USING (window_start, slot)
GROUP BY window_start, flows
