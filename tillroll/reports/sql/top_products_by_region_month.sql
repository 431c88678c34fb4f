-- uses: placed_sales
WITH ranked AS (
    SELECT
        region, transaction_month, product_id,
        sum(total_amount) AS total_revenue,
        row_number() OVER (market ORDER BY total_revenue DESC, product_id) AS revenue_rank,
        100e0 * total_revenue / nullif(sum(total_revenue) OVER market, 0) AS revenue_share
    FROM placed_sales
    WHERE transaction_month IS NOT NULL AND product_id IS NOT NULL AND total_amount IS NOT NULL
    GROUP BY region, transaction_month, product_id
    WINDOW market AS (PARTITION BY region, transaction_month)
)
SELECT now.*, earlier.revenue_rank AS previous_rank
FROM ranked AS now
LEFT JOIN ranked AS earlier
    ON earlier.region IS NOT DISTINCT FROM now.region
    AND earlier.product_id = now.product_id
    AND earlier.transaction_month = now.transaction_month - INTERVAL 1 MONTH
WHERE now.revenue_rank <= 10
