-- uses: csv_lines
SELECT
    file_id, request_id,
    CAST(len(headings) AS INT) AS header_fields,
    count(*) - 1 AS data_lines,
    count(*) FILTER (NOT is_header AND line_text = '') AS empty_lines,
    count(*) FILTER (line_text <> '' AND len(fields) < len(headings)) AS short_lines,
    count(*) FILTER (len(fields) > len(headings)) AS long_lines,
    count(*) FILTER (NOT is_header AND line_text <> '')
        - count(DISTINCT line_text) FILTER (NOT is_header AND line_text <> '') AS repeated_lines,
    min(line_no) FILTER (line_text <> '' AND len(fields) <> len(headings)) AS first_ragged_line
FROM csv_lines
GROUP BY ALL
