-- The non-empty lines with their fields, which are null where the quoting is broken.
WITH lines AS (
    SELECT
        line_seq,
        file_path,
        line_seq = min(line_seq) OVER (PARTITION BY file_path) AS is_header,
        CASE WHEN is_header THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END
            || ',' AS terminated
    FROM inbox_lines
    WHERE line_text <> ''
)
SELECT
    line_seq,
    file_path,
    is_header,
    CASE WHEN regexp_full_match(terminated, '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
        regexp_extract_all(terminated, '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) END AS fields
FROM lines
