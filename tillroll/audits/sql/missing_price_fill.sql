-- uses: stg_sales, stg_products
WITH donors AS (
    SELECT product_id, transaction_date AS source_date, quantile_disc(price_per_unit, 0.5) AS sold
    FROM stg_sales
    WHERE product_id <> '' AND price_per_unit > 0 AND transaction_date IS NOT NULL
    GROUP BY ALL
), unpriced AS (
    SELECT *, (
        SELECT max(source_date) FROM donors
        WHERE donors.product_id = sale.product_id AND source_date <= sale.transaction_date
    ) AS source_date
    FROM stg_sales AS sale
    WHERE price_per_unit IS NULL
)
SELECT
    transaction_id, transaction_date, product_id, store_id, quantity_sold,
    coalesce(sold, listed) AS estimated_price,
    CAST(quantity_sold * CAST(estimated_price AS DECIMAL(28, 2)) AS DECIMAL(28, 2))
        AS estimated_amount,
    CASE WHEN sold IS NOT NULL THEN 'sales' WHEN listed IS NOT NULL THEN 'list' ELSE 'none' END
        AS price_source,
    source_date
FROM unpriced
LEFT JOIN donors USING (product_id, source_date)
LEFT JOIN (
    SELECT product_id, max(original_price) AS listed
    FROM stg_products WHERE product_id <> '' AND original_price > 0 GROUP BY ALL
) USING (product_id)
