SELECT
    line_seq,
    file_path,
    CASE WHEN fields IS NULL THEN 'bad_quoting' ELSE 'too_many_fields' END AS reason,
    len(header)::INT AS expected_fields,
    len(fields)::INT AS found_fields
FROM split_lines
JOIN file_headers USING (file_path)
WHERE status = 'accepted' AND NOT is_header AND coalesce(len(fields) > len(header), true)
