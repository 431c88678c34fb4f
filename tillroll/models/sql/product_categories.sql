-- The one category of each listed product.
-- uses: stg_products
SELECT product_id, min(product_category) AS product_category FROM stg_products GROUP BY product_id
