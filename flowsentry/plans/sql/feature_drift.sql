WITH sides AS (
    SELECT name, coalesce(value, 0)::DOUBLE AS value, false AS is_live FROM training_cells
    UNION ALL
    SELECT name, coalesce(value, 0)::DOUBLE, true FROM message_cells WHERE is_feature
),
sorted AS (
    SELECT name, list(value ORDER BY value) AS ascending FROM sides WHERE NOT is_live GROUP BY name
),
cuts AS (
    SELECT DISTINCT name, ascending[(k * len(ascending) + 9) // 10] AS cut
    FROM sorted, range(1, 10) AS tenths(k)
),
bins AS (
    SELECT name, lag(cut, 1, '-inf'::DOUBLE) OVER (PARTITION BY name ORDER BY cut) AS above, cut
    FROM (FROM cuts UNION ALL SELECT name, 'inf'::DOUBLE FROM sorted)
),
shares AS (
    SELECT
        bins.name,
        count(*) FILTER (NOT is_live) + 0.5::DOUBLE AS training,
        count(*) FILTER (is_live) + 0.5::DOUBLE AS live,
        training / sum(training) OVER (PARTITION BY bins.name) AS p,
        live / sum(live) OVER (PARTITION BY bins.name) AS q
    FROM bins LEFT JOIN sides ON sides.name = bins.name AND value > above AND value <= cut
    GROUP BY bins.name, cut
),
means AS (
    SELECT
        name,
        avg(value) FILTER (NOT is_live) AS training_mean,
        avg(value) FILTER (is_live) AS live_mean
    FROM sides
    GROUP BY name
)
SELECT
    name AS feature,
    count(*)::INTEGER AS bins,
    training_mean,
    live_mean,
    sum((q - p) * ln(q / p)) AS stability_index
FROM shares JOIN means USING (name)
GROUP BY ALL
