WITH numbered AS (
    SELECT file_id, line_no, row_number() OVER (ORDER BY file_id, line_no) <= 10000000 AS taken
    FROM data_lines
)
SELECT
    file_id,
    count(line_no) AS data_lines,
    (sum(count(line_no)) OVER (ORDER BY file_id) - count(line_no))::BIGINT AS lines_before,
    count(*) FILTER (taken) AS selected,
    min(line_no) FILTER (NOT taken) AS resume_line_no
FROM layouts LEFT JOIN numbered USING (file_id)
GROUP BY file_id
