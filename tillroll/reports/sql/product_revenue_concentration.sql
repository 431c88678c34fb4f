-- uses: stg_sales
SELECT
    *,
    row_number() OVER by_revenue AS revenue_rank,
    sum(total_revenue) OVER by_revenue AS cumulative_revenue,
    100e0 * cumulative_revenue / sum(total_revenue) OVER () AS cumulative_share,
    CASE
        WHEN 5 * (cumulative_revenue - total_revenue) < 4 * sum(total_revenue) OVER () THEN 'A'
        WHEN 20 * (cumulative_revenue - total_revenue) < 19 * sum(total_revenue) OVER () THEN 'B'
        ELSE 'C'
    END AS revenue_class
FROM (SELECT product_id, sum(total_amount) AS total_revenue FROM stg_sales GROUP BY ALL)
WHERE product_id <> '' AND total_revenue > 0
WINDOW by_revenue AS (ORDER BY total_revenue DESC, product_id)
