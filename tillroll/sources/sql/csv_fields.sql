-- For each data line and heading, the last field paired with it.
-- uses: csv_lines
SELECT
    request_id, file_id, line_no, headings[place] AS heading, arg_max(fields[place], place) AS field
FROM (
    SELECT *, unnest(generate_series(1, least(len(fields), len(headings)))) AS place FROM csv_lines
)
WHERE NOT is_header
GROUP BY ALL
