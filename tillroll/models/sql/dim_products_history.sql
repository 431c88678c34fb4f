-- uses: cleaned_catalogues
SELECT
    product_id, product_name, product_category, supplier_id, original_price, price_tier,
    if(bool_and(is_next), 2, 1) AS valid_from,
    if(bool_or(is_next), NULL, 2) AS valid_to
FROM (
    SELECT * FROM cleaned_catalogues
    WHERE product_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY is_next, product_id
        ORDER BY original_price DESC, product_name, product_category, supplier_id
    )
)
GROUP BY ALL
