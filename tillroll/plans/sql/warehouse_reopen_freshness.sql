-- uses: priced_sales, stg_stores
SELECT
    transaction_month, region_category, product_category,
    count(*) FILTER (is_next) AS live_transactions,
    count(*) FILTER (NOT is_next) AS stored_transactions,
    coalesce(sum(total_amount) FILTER (is_next), 0) AS live_revenue,
    coalesce(sum(total_amount) FILTER (NOT is_next), 0) AS stored_revenue
FROM priced_sales
LEFT JOIN stg_stores USING (store_id)
WHERE is_next OR batch_no IS NULL
GROUP BY ALL
