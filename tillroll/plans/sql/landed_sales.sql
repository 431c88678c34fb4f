-- uses: landed_records
SELECT
    record['transaction_id'] AS transaction_id, record['customer_id'] AS customer_id,
    record['product_id'] AS product_id, record['quantity_sold'] AS quantity_sold,
    record['price_per_unit'] AS price_per_unit, record['transaction_date'] AS transaction_date,
    record['salesperson_id'] AS salesperson_id, record['payment_method'] AS payment_method,
    record['store_id'] AS store_id
FROM landed_records
WHERE target_table = 'sales'
