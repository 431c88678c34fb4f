-- uses: stg_sales
SELECT
    transaction_date, store_id, product_id,
    count(*) AS total_transactions,
    CAST(sum(quantity_sold) AS BIGINT) AS total_units,
    sum(total_amount) AS total_revenue,
    count(DISTINCT customer_id) AS unique_customers,
    avg(price_per_unit) AS avg_selling_price,
    max(price_per_unit) AS max_selling_price,
    min(price_per_unit) AS min_selling_price
FROM stg_sales
GROUP BY ALL
