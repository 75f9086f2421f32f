SELECT
    metric,
    window_start + INTERVAL 5 SECOND AS window_end,
    count(*) FILTER (counts AND slot = 'a') / 5 AS rate_a,
    count(*) FILTER (counts AND slot = 'b') / 5 AS rate_b,
    count(*) FILTER (counts AND slot = 'c') / 5 AS rate_c,
    count(*) FILTER (counts AND slot = 'd') / 5 AS rate_d,
    count(*) FILTER (counts AND slot = 'e') / 5 AS rate_e,
    count(*) FILTER (counts AND slot = 'f') / 5 AS rate_f,
    count(*) FILTER (counts AND slot = 'g') / 5 AS rate_g,
    count(*) FILTER (counts AND slot = 'h') / 5 AS rate_h,
    count(*) FILTER (counts AND slot = 'i') / 5 AS rate_i,
    count(*) FILTER (counts AND slot = 'j') / 5 AS rate_j,
    count(*) FILTER (counts AND slot = 'k') / 5 AS rate_k,
    count(*) FILTER (counts AND slot = 'l') / 5 AS rate_l,
    count(*) FILTER (counts AND slot = 'm') / 5 AS rate_m
FROM (
    SELECT *, 'attack' AS metric, is_attack AS counts FROM listed
    UNION ALL
    SELECT *, 'traffic', true FROM listed
)
GROUP BY metric, window_start
