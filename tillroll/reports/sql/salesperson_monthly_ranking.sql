-- uses: placed_sales
SELECT
    store_id, transaction_month, salesperson_id,
    count(*) AS total_transactions,
    count(DISTINCT customer_id) AS unique_customers,
    coalesce(sum(total_amount), 0) AS total_revenue,
    row_number() OVER (floor ORDER BY total_revenue DESC, salesperson_id) AS revenue_rank,
    100e0 * total_revenue / nullif(sum(total_revenue) OVER floor, 0) AS revenue_share
FROM placed_sales
WHERE transaction_month IS NOT NULL AND store_id <> '' AND salesperson_id <> ''
GROUP BY store_id, transaction_month, salesperson_id
WINDOW floor AS (PARTITION BY store_id, transaction_month)
