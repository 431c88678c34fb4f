-- uses: stg_sales, stg_products, stg_stores
SELECT
    dimension, key_value,
    CASE WHEN key_value IS NULL THEN 'null_key' WHEN version_count = 1 THEN 'copies'
        ELSE 'conflict' END AS problem,
    row_count, version_count, sales_rows,
    sales_rows * (row_count - 1) AS extra_join_rows
FROM (
    SELECT
        'product' AS dimension, product_id AS key_value, count(*) AS row_count,
        count(DISTINCT (product_name, product_category, supplier_id, original_price))
            AS version_count,
        (SELECT count(*) FROM stg_sales WHERE product_id = p.product_id) AS sales_rows
    FROM stg_products AS p GROUP BY product_id
    UNION ALL
    SELECT
        'store', store_id, count(*),
        count(DISTINCT (store_name, region, manager_id, manager_name)),
        (SELECT count(*) FROM stg_sales WHERE store_id = s.store_id)
    FROM stg_stores AS s GROUP BY store_id
)
WHERE key_value IS NULL OR row_count > 1
