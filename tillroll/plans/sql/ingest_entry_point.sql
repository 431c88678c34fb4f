-- uses: served_requests
SELECT
    request_id, target_table, status, rows_loaded,
    CASE WHEN target_table IS NOT NULL THEN CAST(
        sum(rows_loaded) OVER (PARTITION BY target_table, last_full_load ORDER BY request_id)
        AS BIGINT
    ) END AS table_rows
FROM served_requests
