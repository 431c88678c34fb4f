-- uses: stg_sales, fct_sales_build, sales_metrics_mart
SELECT
    transaction_date,
    CAST(sum(n) FILTER (layer = 'staged') AS BIGINT) AS staged_transactions,
    CAST(sum(n) FILTER (layer = 'fact') AS BIGINT) AS fact_transactions,
    CAST(sum(n) FILTER (layer = 'mart') AS BIGINT) AS mart_transactions,
    sum(revenue) FILTER (layer = 'staged') AS staged_revenue,
    sum(revenue) FILTER (layer = 'fact') AS fact_revenue,
    sum(revenue) FILTER (layer = 'mart') AS mart_revenue,
    staged_transactions = fact_transactions AND fact_transactions = mart_transactions AS is_balanced
FROM (
    SELECT 'mart', transaction_date, total_transactions, total_revenue FROM sales_metrics_mart
    UNION ALL SELECT 'fact', transaction_date, 1, total_amount FROM fct_sales_build
    UNION ALL SELECT 'staged', transaction_date, 1, total_amount FROM stg_sales
) AS layers (layer, transaction_date, n, revenue)
GROUP BY transaction_date
