-- uses: stg_sales
SELECT
    transaction_id, transaction_date, store_id, product_id, quantity_sold, price_per_unit,
    usual_price,
    CAST(CAST(price_per_unit AS DECIMAL(28, 2)) * 0.01 AS DECIMAL(18, 2)) AS likely_price,
    CAST(quantity_sold * CAST(price_per_unit - likely_price AS DECIMAL(28, 2)) AS DECIMAL(28, 2))
        AS overstated_revenue
FROM stg_sales
JOIN (
    SELECT product_id, quantile_disc(price_per_unit, 0.5) AS usual_price
    FROM stg_sales
    WHERE product_id <> '' AND price_per_unit > 0
    GROUP BY product_id
) USING (product_id)
WHERE price_per_unit BETWEEN CAST(usual_price AS DECIMAL(28, 2)) * 50
    AND CAST(usual_price AS DECIMAL(28, 2)) * 200
