-- uses: stg_sales
SELECT
    customer_id,
    count(*) AS total_transactions,
    CAST(coalesce(sum(quantity_sold), 0) AS BIGINT) AS total_units,
    coalesce(sum(total_amount), 0) AS total_revenue,
    count(DISTINCT product_id) AS unique_products,
    count(DISTINCT transaction_date) AS active_days,
    min(transaction_date) AS first_date,
    max(transaction_date) AS last_date,
    first(store_id ORDER BY visits DESC, store_id) AS main_store_id
FROM (SELECT *, count(store_id) OVER (PARTITION BY customer_id, store_id) AS visits FROM stg_sales)
WHERE customer_id <> ''
GROUP BY customer_id
