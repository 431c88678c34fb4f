-- uses: store_product_revenue
SELECT
    *,
    row_number() OVER (day ORDER BY total_revenue DESC, store_id, product_id)
        AS daily_store_revenue_rank,
    percent_rank() OVER (day ORDER BY total_revenue) AS daily_store_revenue_percentile,
    row_number() OVER (day ORDER BY product_total_revenue DESC, product_id, store_id)
        AS daily_product_revenue_rank,
    percent_rank() OVER (day ORDER BY product_total_revenue) AS daily_product_revenue_percentile
FROM store_product_revenue
LEFT JOIN (
    SELECT transaction_date, product_id, sum(total_amount) AS product_total_revenue
    FROM stg_sales GROUP BY ALL
) USING (transaction_date, product_id)
WINDOW day AS (PARTITION BY transaction_date)
