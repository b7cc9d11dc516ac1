-- The well-formed lines of accepted files, as a map from the feed's own columns to their cells.
SELECT
    line_seq,
    file_path,
    feed,
    entity,
    map(own, list_transform(
        list_transform(own, lambda name: fields[list_position(header, name)]),
        lambda cell: CASE WHEN NOT list_contains(tokens, cell) THEN cell END
    )) AS cells
FROM split_lines
JOIN (SELECT *, (SELECT list(token) FROM missing_tokens) AS tokens FROM file_headers)
    USING (file_path)
WHERE status = 'accepted' AND NOT is_header AND len(fields) <= len(header)
