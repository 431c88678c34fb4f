-- What the landing tables hold after all calls. A batch load turns empty fields into nulls.
-- uses: served_requests
SELECT
    target_table, mode,
    map_from_entries([e FOR e IN map_entries(record) IF mode = 'realtime' OR e.value <> ''])
        AS record
FROM csv_records
JOIN (
    SELECT request_id, target_table FROM served_requests
    QUALIFY status = 'loaded'
        AND last_full_load IS NOT DISTINCT FROM max(last_full_load) OVER (PARTITION BY target_table)
) USING (request_id)
WHERE mode = 'realtime' OR NOT is_empty
