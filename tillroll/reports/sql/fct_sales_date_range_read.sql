-- uses: fct_sales_build
SELECT
    store_id, product_category,
    count(*) AS total_transactions,
    count(DISTINCT transaction_date) AS selling_days,
    count(DISTINCT customer_id) AS unique_customers,
    CAST(sum(quantity_sold) AS BIGINT) AS total_units,
    sum(total_amount) AS total_revenue
FROM fct_sales_build
WHERE transaction_month = DATE '2023-12-01'
GROUP BY ALL
