-- uses: dataset_summary, numeric_summary, correlation_matrix, quality_rule_counts
SELECT 'dataset' AS section, 'sales' AS subject, metric, metric_value
FROM (
    SELECT CAST(COLUMNS(*) AS DOUBLE) FROM (
        SELECT * REPLACE (
            CAST(start_date AS DATE) - DATE '1970-01-01' AS start_date,
            CAST(end_date AS DATE) - DATE '1970-01-01' AS end_date
        ) FROM dataset_summary
    )
) UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'numeric', column_name, metric, metric_value
FROM numeric_summary UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (* EXCLUDE (column_name)))
UNION ALL
SELECT 'correlation', * FROM correlation_matrix
UNION ALL
SELECT 'rules', rule_name, 'rows', violating_rows FROM quality_rule_counts
