-- uses: fact
SELECT
    transaction_date, product_category,
    count(DISTINCT product_id) AS category_unique_products,
    CAST(sum(quantity_sold) AS BIGINT) AS category_units_sold,
    sum(total_amount) AS category_revenue,
    avg(price_per_unit) AS category_avg_price,
    count(DISTINCT store_id) AS category_selling_stores,
    100e0 * category_revenue / nullif(any_value(day_revenue), 0) AS category_revenue_share
FROM (SELECT *, sum(total_amount) OVER (PARTITION BY transaction_date) AS day_revenue FROM fact)
GROUP BY transaction_date, product_category
