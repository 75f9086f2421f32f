WITH counts AS (
    SELECT
        time_bucket(INTERVAL 5 SECOND, written_at) + INTERVAL 5 SECOND AS batch_end,
        flow_label,
        count(*) AS flows,
        count(*) FILTER (is_correct) AS correct
    FROM verdicts
    WHERE flow_label IS NOT NULL
    GROUP BY ALL
),
running AS (
    SELECT
        batch_end, flow_label, sum(flows) OVER so_far AS flows, sum(correct) OVER so_far AS correct
    FROM (FROM (SELECT DISTINCT batch_end FROM counts), (SELECT DISTINCT flow_label FROM counts))
    LEFT JOIN counts USING (batch_end, flow_label)
    WINDOW so_far AS (PARTITION BY flow_label ORDER BY batch_end)
),
leaders AS (
    SELECT *, row_number() OVER (PARTITION BY batch_end ORDER BY flows DESC, flow_label) AS standing
    FROM running
    WHERE flows > 0
    QUALIFY standing <= 6
),
cells AS (
    SELECT
        batch_end,
        coalesce(standing, 7) AS place,
        sum(flows)::BIGINT AS total,
        printf('%.1f%%', round_even(1000 * sum(correct) / sum(flows), 0) / 10) AS accuracy
    FROM leaders
    GROUP BY batch_end, ROLLUP (standing)
)
SELECT
    batch_end,
    max(accuracy) FILTER (place = 1) AS a1,
    max(accuracy) FILTER (place = 2) AS a2,
    max(accuracy) FILTER (place = 3) AS a3,
    max(accuracy) FILTER (place = 4) AS a4,
    max(accuracy) FILTER (place = 5) AS a5,
    max(accuracy) FILTER (place = 6) AS a6,
    max(accuracy) FILTER (place = 7) AS a7,
    max(total) FILTER (place = 1) AS t1,
    max(total) FILTER (place = 2) AS t2,
    max(total) FILTER (place = 3) AS t3,
    max(total) FILTER (place = 4) AS t4,
    max(total) FILTER (place = 5) AS t5,
    max(total) FILTER (place = 6) AS t6,
    max(total) FILTER (place = 7) AS t7
FROM cells
GROUP BY batch_end
