-- uses: store_product_revenue, stg_stores, stg_products
SELECT
    transaction_date, store_id, product_id, region, product_category, total_revenue,
    sum(total_revenue) OVER in_region AS region_daily_revenue,
    avg(total_revenue) OVER in_region AS region_daily_avg_revenue,
    sum(total_revenue) OVER in_category AS category_daily_revenue,
    avg(total_revenue) OVER in_category AS category_daily_avg_revenue
FROM store_product_revenue
LEFT JOIN stg_stores USING (store_id)
LEFT JOIN stg_products USING (product_id)
WINDOW
    in_region AS (PARTITION BY transaction_date, region),
    in_category AS (PARTITION BY transaction_date, product_category)
