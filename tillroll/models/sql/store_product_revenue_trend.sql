-- uses: store_product_revenue
SELECT
    *,
    lag(total_revenue) OVER series AS prev_day_revenue,
    total_revenue - prev_day_revenue AS revenue_day_change,
    sum(total_revenue) OVER series AS cumulative_revenue,
    avg(total_revenue) OVER (series ROWS 6 PRECEDING) AS rolling_7day_avg_revenue
FROM store_product_revenue
WINDOW series AS (PARTITION BY store_id, product_id ORDER BY transaction_date)
