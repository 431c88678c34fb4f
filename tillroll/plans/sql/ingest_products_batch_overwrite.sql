-- uses: batch_loaded_records as landed_records, landed_products
SELECT * REPLACE (
    CASE WHEN regexp_full_match(orig_price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN TRY_CAST(orig_price AS DECIMAL(18, 2)) END AS orig_price
)
FROM landed_products
