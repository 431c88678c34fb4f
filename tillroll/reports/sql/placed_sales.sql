-- Each staged sale once, with its month, its one region and its one category.
-- uses: stg_sales, store_regions, product_categories
SELECT *, CAST(date_trunc('month', transaction_date) AS DATE) AS transaction_month
FROM stg_sales
LEFT JOIN store_regions USING (store_id)
LEFT JOIN product_categories USING (product_id)
