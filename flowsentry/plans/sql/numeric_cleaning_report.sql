SELECT
    titles.title AS feature,
    count(cell) AS cells,
    count(value) AS numbers,
    count(*) FILTER (value = 0) AS true_zeros,
    count(*) FILTER (regexp_full_match(cell, '[\s\v]*')) AS blank,
    count(*) FILTER (
        (is_decimal AND value IS NULL)
        OR regexp_full_match(cell, '[\s\v]*[+-]?(nan|inf|infinity)[\s\v]*', 'i')
    ) AS non_finite,
    cells - numbers - blank - non_finite AS other_text
FROM titles LEFT JOIN capture_cells USING (name)
WHERE titles.is_feature
GROUP BY titles.title
