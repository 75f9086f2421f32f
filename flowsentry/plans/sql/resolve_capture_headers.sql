SELECT
    file_id,
    title,
    (place - 1)::INTEGER AS field_index,
    len([field FOR field IN fields IF field = title])::INTEGER AS occurrences,
    len(fields)::INTEGER AS header_fields,
    fields_needed IS NOT NULL AS file_usable
FROM header_titles JOIN layouts USING (file_id)
