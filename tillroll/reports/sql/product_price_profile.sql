-- uses: stg_sales
SELECT
    product_id,
    count(price) AS price_count,
    count(*) - count(price) AS null_count,
    avg(price) AS mean_price,
    q[1] AS p25, q[2] AS p50, q[3] AS p75,
    count(*) FILTER (price NOT BETWEEN q[1] - fence AND q[3] + fence) AS outlier_count,
    CASE
        WHEN count(DISTINCT price) FILTER (quantity_sold IS NOT NULL) < 2
            OR count(DISTINCT quantity_sold) FILTER (price IS NOT NULL) < 2 THEN NULL
        WHEN abs(corr(price, quantity_sold)) <= 1e-9 THEN 0
        ELSE corr(price, quantity_sold)
    END AS price_quantity_corr
FROM (
    SELECT
        product_id, quantity_sold, price_per_unit AS price,
        quantile_disc(price_per_unit, [0.25, 0.5, 0.75]) OVER (PARTITION BY product_id) AS q,
        1.5 * (CAST(q[3] AS DECIMAL(28, 2)) - q[1]) AS fence
    FROM stg_sales
)
GROUP BY product_id, q
