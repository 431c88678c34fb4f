-- uses: stg_sales, stg_stores
SELECT
    c.store_id, calendar_date,
    coalesce(sum(revenue) FILTER (transaction_date = calendar_date), 0) AS daily_revenue,
    daily_revenue - coalesce(sum(revenue) FILTER (transaction_date = calendar_date - 1), 0)
        AS day_change,
    daily_revenue - coalesce(sum(revenue) FILTER (transaction_date = calendar_date - 7), 0)
        AS week_change,
    coalesce(sum(revenue) FILTER (transaction_date > calendar_date - 7), 0) AS revenue_7day,
    coalesce(sum(revenue) FILTER (transaction_date >= date_trunc('month', calendar_date)), 0)
        AS month_to_date_revenue
FROM (
    SELECT store_id, DATE '2023-10-01' + CAST(unnest(range(213)) AS INT) AS calendar_date
    FROM (SELECT DISTINCT store_id FROM stg_stores WHERE store_id IS NOT NULL)
) AS c
LEFT JOIN (
    SELECT store_id, transaction_date, sum(total_amount) AS revenue FROM stg_sales GROUP BY ALL
) AS s ON s.store_id = c.store_id AND transaction_date BETWEEN calendar_date - 31 AND calendar_date
GROUP BY c.store_id, calendar_date
