-- uses: stg_sales
SELECT
    *,
    avg(avg_selling_price) OVER recent AS rolling_7day_avg_price,
    if(stddev_samp(avg_selling_price) OVER recent <= 1e-9, 0,
        stddev_samp(avg_selling_price) OVER recent) AS rolling_7day_price_stddev
FROM (
    SELECT transaction_date, store_id, product_id, avg(price_per_unit) AS avg_selling_price
    FROM stg_sales GROUP BY ALL
)
WINDOW recent AS (PARTITION BY product_id ORDER BY transaction_date, store_id ROWS 6 PRECEDING)
