-- What the sales landing table holds if only realtime calls are served.
-- uses: csv_records
SELECT 'sales' AS target_table, record
FROM csv_records
WHERE dataset_name = 'Sales_Data' AND mode = 'realtime'
