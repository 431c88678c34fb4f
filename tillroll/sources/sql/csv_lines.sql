-- Every archived line with its fields, and its file's request and normalised headings.
SELECT
    file_id, line_no, line_text, fields,
    line_no = min(line_no) OVER file AS is_header,
    arg_min(request_id, line_no) OVER file AS request_id,
    [replace(lower(trim(h, ' ')), ' ', '_') FOR h IN arg_min(fields, line_no) OVER file] AS headings
FROM (
    SELECT
        *,
        list_transform(
            regexp_extract_all(
                if(line_text = '', '', ',' || line_text), ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1
            ),
            lambda f: if(
                f[1] = '"',
                replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"')
                    || regexp_replace(f, '^"(?:[^"]|"")*"?', ''),
                f
            )
        ) AS fields
    FROM feed_lines
)
WINDOW file AS (PARTITION BY file_id)
