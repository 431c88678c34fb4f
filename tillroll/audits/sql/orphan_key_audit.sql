-- uses: stg_sales, stg_products, stg_stores
SELECT
    dimension, key_value,
    count(*) AS sales_rows, sum(total_amount) AS total_revenue,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM (
    SELECT 'product' AS dimension, product_id AS key_value, total_amount, transaction_date
    FROM stg_sales ANTI JOIN stg_products USING (product_id)
    UNION ALL
    SELECT 'store', store_id, total_amount, transaction_date
    FROM stg_sales ANTI JOIN stg_stores USING (store_id)
)
GROUP BY ALL
