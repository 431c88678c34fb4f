-- uses: csv_lines, csv_fields
SELECT
    request_id, heading AS column_name, first_position,
    count(field) AS filled_count,
    CASE
        WHEN bool_and(regexp_full_match(field, '[+-]?\d{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(field, '[+-]?\d+(\.\d+)?')) THEN 'double'
        ELSE 'string'
    END AS detected_type
FROM (
    SELECT request_id, heading, CAST(min(list_position(headings, heading)) AS INT) AS first_position
    FROM (SELECT request_id, headings, unnest(headings) AS heading FROM csv_lines WHERE is_header)
    GROUP BY ALL
)
LEFT JOIN (SELECT * FROM csv_fields WHERE field <> '') USING (request_id, heading)
GROUP BY ALL
