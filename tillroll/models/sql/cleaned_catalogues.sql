-- Both exports of the catalogue, trimmed and typed.
SELECT
    is_next,
    trim(product_id, ' ') AS product_id,
    trim(product_name, ' ') AS product_name,
    trim(product_category, ' ') AS product_category,
    trim(supplier_id, ' ') AS supplier_id,
    CASE WHEN regexp_full_match(orig_price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN TRY_CAST(orig_price AS DECIMAL(18, 2)) END AS original_price,
    CASE
        WHEN original_price IS NULL OR original_price >= 500 THEN 'Luxury'
        WHEN original_price >= 300 THEN 'Premium'
        WHEN original_price >= 100 THEN 'Mid-Range'
        ELSE 'Budget'
    END AS price_tier
FROM (
    SELECT false AS is_next, * FROM raw_products
    UNION ALL
    SELECT true AS is_next, * FROM raw_products_next
)
