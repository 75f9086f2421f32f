WITH senders AS (
    SELECT window_start, server_ip, src_ip, count(*) AS sent
    FROM listed
    WHERE is_attack AND src_ip IS NOT NULL
    GROUP BY ALL
)
SELECT
    window_start,
    server_ip,
    sum(sent)::BIGINT AS attacks,
    count(*) AS sources,
    first(src_ip ORDER BY sent DESC, src_ip) AS top_source,
    max(sent) / attacks AS top_share,
    CASE WHEN top_share > 0.5 THEN 'single' ELSE 'distributed' END AS flood_kind
FROM senders
GROUP BY window_start, server_ip
HAVING attacks >= 20
