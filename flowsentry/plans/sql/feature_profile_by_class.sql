SELECT
    flow_label,
    name AS feature,
    count(value) AS usable,
    count(*) - count(value) AS unusable,
    count(*) FILTER (value = 0) AS zeros,
    min(value::DOUBLE) AS min_value,
    max(value::DOUBLE) AS max_value,
    avg(value::DOUBLE) AS mean_value,
    stddev_pop(value::DOUBLE) AS stddev_value
FROM training_cells
WHERE flow_label <> ''
GROUP BY flow_label, name
