-- uses: landed_records
SELECT
    record['product_id'] AS product_id, record['product_name'] AS product_name,
    record['product_category'] AS product_category, record['supplier_id'] AS supplier_id,
    record['orig_price'] AS orig_price
FROM landed_records
WHERE target_table = 'products'
