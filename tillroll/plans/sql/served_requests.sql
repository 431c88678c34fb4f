-- Every ingestion call with its outcome, and the last full load of its table up to then.
-- uses: csv_records
SELECT
    *,
    max(request_id) FILTER (status = 'loaded' AND mode = 'batch')
        OVER (PARTITION BY target_table ORDER BY request_id) AS last_full_load
FROM (
    SELECT
        request_id,
        coalesce(ingestion_mode, 'batch') AS mode,
        MAP {
            'Sales_Data': 'sales', 'Store_Data': 'stores', 'Product_Data': 'products'
        }[dataset_name]
            AS target_table,
        CASE
            WHEN mode NOT IN ('batch', 'realtime') THEN 'bad_mode'
            WHEN target_table IS NULL THEN 'unknown_dataset'
            WHEN mode = 'batch' AND ragged > 0 THEN 'failed'
            ELSE 'loaded'
        END AS status,
        if(status = 'loaded', coalesce(if(mode = 'batch', filled, lines), 0), 0) AS rows_loaded
    FROM ingest_requests
    LEFT JOIN (
        SELECT
            request_id, count(*) AS lines,
            count(*) FILTER (NOT is_empty) AS filled, count(*) FILTER (is_ragged) AS ragged
        FROM csv_records GROUP BY request_id
    ) USING (request_id)
)
