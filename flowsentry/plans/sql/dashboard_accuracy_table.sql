WITH totals AS (
    SELECT
        row_number() OVER (ORDER BY count(*) DESC, flow_label) AS place,
        flow_label AS "Traffic Class",
        printf('%.1f%%', round_even(1000 * count(*) FILTER (is_correct) / count(*), 0) / 10)
            AS "Accuracy",
        count(*)::VARCHAR AS "Total"
    FROM kept
    WHERE flow_label IS NOT NULL
    GROUP BY flow_label
)
SELECT
    row_name,
    max(cell) FILTER (place = 1) AS class_1,
    max(cell) FILTER (place = 2) AS class_2,
    max(cell) FILTER (place = 3) AS class_3,
    max(cell) FILTER (place = 4) AS class_4,
    max(cell) FILTER (place = 5) AS class_5,
    max(cell) FILTER (place = 6) AS class_6
FROM (VALUES ('Traffic Class'), ('Accuracy'), ('Total')) AS names(row_name)
LEFT JOIN (
    FROM totals UNPIVOT (cell FOR row_name IN ("Traffic Class", "Accuracy", "Total"))
) USING (row_name)
GROUP BY row_name
