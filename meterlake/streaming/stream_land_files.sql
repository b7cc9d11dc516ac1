SELECT
    file_path,
    f.feed,
    f.entity,
    count(line_seq) AS landed_rows,
    (SELECT count(*) FROM quarantine_malformed_lines q WHERE q.file_path = f.file_path)
        AS malformed_lines,
    coalesce(sum(cardinality(cells) - list_count(map_values(cells))), 0)::BIGINT AS null_cells
FROM file_headers f
LEFT JOIN landed_records USING (file_path)
WHERE status = 'accepted'
GROUP BY file_path, f.feed, f.entity
