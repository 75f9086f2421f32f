WITH ranked AS MATERIALIZED (
    SELECT
        *,
        rank() OVER (PARTITION BY name ORDER BY value)
            + (count(*) OVER (PARTITION BY name, value) - 1) / 2 AS mean_rank
    FROM (SELECT flow_id, name, coalesce(value, 0)::DOUBLE + 0 AS value FROM training_cells)
)
SELECT
    one.name AS feature_a,
    other.name AS feature_b,
    count(*) AS flows,
    nullif(corr(one.value, other.value), 'NaN') AS pearson,
    nullif(corr(one.mean_rank, other.mean_rank), 'NaN') AS spearman
FROM ranked AS one JOIN ranked AS other USING (flow_id)
WHERE one.name < other.name
GROUP BY ALL
