SELECT
    file_id,
    line_no,
    CASE
        WHEN fields_needed IS NULL THEN 'missing_column'
        WHEN bare = '' THEN 'blank_line'
        ELSE 'short_line'
    END AS reason,
    len(fields)::INTEGER AS field_count,
    fields_needed,
    line_text
FROM data_lines
WHERE NOT accepted
