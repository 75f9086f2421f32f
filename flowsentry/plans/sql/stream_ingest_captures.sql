SELECT
    file_id,
    count(line_no) AS data_lines,
    count(*) FILTER (accepted) AS published,
    count(*) FILTER (NOT accepted) AS quarantined
FROM layouts LEFT JOIN data_lines USING (file_id)
GROUP BY file_id
