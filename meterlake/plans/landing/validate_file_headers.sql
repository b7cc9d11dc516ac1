WITH differences AS (
    SELECT
        file_path,
        status,
        CASE WHEN status NOT IN ('unknown_file', 'no_header') THEN list_transform(
            [
                list_filter(required, lambda name: NOT list_contains(header, name)),
                list_filter(optional, lambda name: NOT list_contains(header, name)),
                list_filter(header, lambda name: NOT list_contains(own, name))
            ],
            lambda found: coalesce(array_to_string(list_sort(list_distinct(found)), ','), '')
        ) END AS listed
    FROM file_headers
)
SELECT
    file_path,
    status,
    listed[1] AS missing_required,
    listed[2] AS absent_optional,
    listed[3] AS extra_columns,
    (SELECT count(*) FROM split_lines l WHERE l.file_path = d.file_path AND NOT is_header)
        AS data_lines
FROM differences d
