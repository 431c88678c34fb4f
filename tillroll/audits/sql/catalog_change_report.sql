-- uses: cleaned_catalogues, stg_sales
WITH standing AS (
    SELECT * FROM cleaned_catalogues
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY is_next, product_id
        ORDER BY original_price DESC, product_name, product_category, supplier_id
    ) = 1
)
SELECT
    product_id,
    CASE WHEN o.is_next IS NULL THEN 'added' WHEN n.is_next IS NULL THEN 'removed'
        ELSE 'changed' END AS change_type,
    o.original_price AS old_price, n.original_price AS new_price,
    o.product_category AS old_category, n.product_category AS new_category,
    (o.price_tier <> n.price_tier) IS TRUE AS tier_changed,
    coalesce(sold, 0) AS sales_rows
FROM (SELECT * FROM standing WHERE NOT is_next) AS o
FULL JOIN (SELECT * FROM standing WHERE is_next) AS n USING (product_id)
LEFT JOIN (SELECT product_id, count(*) AS sold FROM stg_sales GROUP BY ALL) USING (product_id)
WHERE o.is_next IS NULL OR n.is_next IS NULL
    OR (o.product_name, o.product_category, o.supplier_id, o.original_price)
        IS DISTINCT FROM (n.product_name, n.product_category, n.supplier_id, n.original_price)
