-- uses: current_sales
SELECT
    product_id,
    count(*) AS total_transactions,
    CAST(coalesce(sum(quantity_sold), 0) AS BIGINT) AS total_units_sold,
    coalesce(sum(total_amount), 0) AS total_revenue,
    avg(price_per_unit) AS avg_selling_price
FROM current_sales
GROUP BY product_id
