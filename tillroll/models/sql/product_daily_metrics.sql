-- uses: fact
SELECT
    product_id, transaction_date,
    CAST(sum(quantity_sold) AS BIGINT) AS product_total_units,
    sum(total_amount) AS product_total_revenue,
    avg(price_per_unit) AS product_avg_price,
    count(DISTINCT store_id) AS product_selling_stores,
    count(DISTINCT customer_id) AS product_unique_customers,
    100e0 * product_total_units / nullif(any_value(day_units), 0) AS daily_quantity_share,
    100e0 * product_total_revenue / nullif(any_value(day_revenue), 0) AS daily_revenue_share,
    avg(price_difference) AS avg_price_deviation,
    if(abs(avg(price_difference_pct)) <= 1e-9, 0, avg(price_difference_pct))
        AS avg_price_deviation_pct
FROM (
    SELECT *, sum(quantity_sold) OVER day AS day_units, sum(total_amount) OVER day AS day_revenue
    FROM fact
    WINDOW day AS (PARTITION BY transaction_date)
)
GROUP BY product_id, transaction_date
