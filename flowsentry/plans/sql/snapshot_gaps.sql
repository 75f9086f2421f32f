WITH gaps AS (
    SELECT
        metric,
        taken_at AS gap_start,
        lead(taken_at) OVER (PARTITION BY metric ORDER BY taken_at) AS gap_end,
        epoch_us(gap_end) - epoch_us(gap_start) AS micros
    FROM (SELECT DISTINCT metric, taken_at FROM snapshots)
),
medians AS (
    SELECT metric, list(micros ORDER BY micros)[(count(*) + 1) // 2] AS usual
    FROM gaps
    WHERE micros IS NOT NULL
    GROUP BY metric
)
SELECT metric, gap_start, gap_end, micros / 1e6 AS gap_seconds, usual / 1e6 AS usual_seconds
FROM gaps JOIN medians USING (metric)
WHERE micros > 5 * usual
