WITH numbered AS (
    SELECT
        *,
        (row_number() OVER (ORDER BY file_id, line_no) - 1)
            // least(10000000, (count(*) OVER () + 2) // 3) + 1 AS run
    FROM data_lines
)
SELECT
    run::INTEGER AS run_no,
    count(*) AS data_lines,
    count(*) FILTER (accepted) AS published,
    count(*) FILTER (NOT accepted) AS quarantined,
    lead(min(file_id)) OVER (ORDER BY run) AS resume_file_id,
    lead(first(line_no ORDER BY file_id, line_no)) OVER (ORDER BY run) AS resume_line_no
FROM numbered
GROUP BY run
