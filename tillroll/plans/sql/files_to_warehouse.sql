-- uses: landed_sales as raw_sales, landed_products as raw_products, landed_stores as raw_stores
-- uses: stg_sales, stg_products, stg_stores
SELECT
    transaction_date, region,
    count(*) AS total_transactions,
    CAST(sum(quantity_sold) AS BIGINT) AS total_units,
    sum(total_amount) AS total_revenue
FROM stg_sales
LEFT JOIN stg_products AS in_fact USING (product_id)
LEFT JOIN stg_products AS in_mart USING (product_id)
LEFT JOIN stg_stores USING (store_id)
GROUP BY ALL
