-- Every data line with its request, and its fields as a map by heading.
-- uses: csv_lines, csv_fields
SELECT
    request_id, dataset_name, coalesce(ingestion_mode, 'batch') AS mode,
    line_text = '' AS is_empty,
    line_text <> '' AND len(fields) <> len(headings) AS is_ragged,
    record
FROM csv_lines
JOIN ingest_requests USING (request_id)
LEFT JOIN (
    SELECT file_id, line_no, map_from_entries(list((heading, field))) AS record
    FROM csv_fields GROUP BY ALL
) USING (file_id, line_no)
WHERE NOT is_header
