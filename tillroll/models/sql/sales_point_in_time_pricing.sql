-- uses: stg_sales, product_version_history
SELECT
    transaction_id, transaction_date, sale.product_id, store_id,
    quantity_sold, price_per_unit, total_amount,
    version_no, product_category, price_tier,
    original_price AS product_original_price,
    CAST(CAST(price_per_unit AS DECIMAL(19, 2)) - original_price AS DECIMAL(19, 2))
        AS price_difference,
    100 * CAST(price_difference AS DOUBLE) / nullif(original_price, 0) AS price_difference_pct
FROM stg_sales AS sale
LEFT JOIN product_version_history AS listing
    ON sale.product_id = listing.product_id
    AND valid_from <= transaction_date
    AND transaction_date < coalesce(valid_to, DATE '9999-12-31')
