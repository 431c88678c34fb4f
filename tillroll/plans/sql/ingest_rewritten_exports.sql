-- uses: csv_records
WITH amounts AS (
    SELECT
        request_id,
        record['quantity_sold'] AS quantity_text,
        record['price_per_unit'] AS price_text,
        CASE WHEN regexp_full_match(quantity_text, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(quantity_text AS INT) END AS quantity,
        CASE WHEN regexp_full_match(price_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(price_text AS DECIMAL(18, 2)) END AS price
    FROM csv_records
)
SELECT
    request_id,
    coalesce(lines, 0) AS rows_loaded,
    CAST(sum(coalesce(lines, 0)) OVER (ORDER BY request_id) AS BIGINT) AS table_rows,
    sum(revenue) OVER (ORDER BY request_id) AS table_revenue
FROM ingest_requests
LEFT JOIN (
    SELECT request_id, count(*) AS lines, sum(quantity * CAST(price AS DECIMAL(28, 2))) AS revenue
    FROM amounts GROUP BY request_id
) USING (request_id)
WHERE dataset_name = 'Sales_Data' AND ingestion_mode = 'realtime'
