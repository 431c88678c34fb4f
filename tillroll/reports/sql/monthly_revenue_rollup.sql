-- uses: placed_sales
SELECT
    transaction_month,
    ['region_and_category', 'region', 'category', 'month'][grouping(region, product_category) + 1]
        AS grain,
    region, product_category,
    count(*) AS total_transactions,
    count(DISTINCT customer_id) AS unique_customers,
    CAST(sum(quantity_sold) AS BIGINT) AS total_units,
    sum(total_amount) AS total_revenue
FROM placed_sales
WHERE transaction_month IS NOT NULL
GROUP BY transaction_month, CUBE (region, product_category)
