-- Each delivered file with its feed, its header's names and its status.
WITH headers AS (
    SELECT
        file_path,
        list_transform(fields, lambda name: lower(regexp_replace(name, '^\s+|\s+$', '', 'g')))
            AS header
    FROM split_lines
    WHERE is_header
)
SELECT
    *,
    CASE
        WHEN feed IS NULL THEN 'unknown_file'
        WHEN header IS NULL THEN 'no_header'
        WHEN list_unique(header) < len(header) THEN 'repeated_column'
        WHEN NOT list_has_all(header, required) THEN 'missing_column'
        ELSE 'accepted'
    END AS status
FROM (SELECT DISTINCT file_path FROM inbox_lines)
LEFT JOIN headers USING (file_path)
LEFT JOIN feed_columns ON file_name = string_split(file_path, '/')[-1]
