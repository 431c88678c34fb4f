-- Sales beside each catalogue row of their product, where quantity and prices are above zero.
-- uses: stg_sales, stg_products
SELECT *, CAST(price_per_unit AS DECIMAL(28, 2)) - original_price AS difference
FROM stg_sales
JOIN stg_products USING (product_id)
WHERE quantity_sold > 0 AND price_per_unit > 0 AND original_price > 0
