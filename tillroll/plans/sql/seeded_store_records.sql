-- The first export of the store list, without its empty lines and blank fields.
-- uses: csv_records
SELECT
    'stores' AS target_table,
    map_from_entries([e FOR e IN map_entries(record) IF trim(e.value, ' ') <> '']) AS record
FROM csv_records
WHERE NOT is_empty
    AND request_id = (SELECT min(request_id) FROM ingest_requests WHERE dataset_name = 'Store_Data')
