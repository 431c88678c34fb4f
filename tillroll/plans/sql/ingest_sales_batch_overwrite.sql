-- uses: batch_loaded_records as landed_records, landed_sales as raw_sales, cleaned_sales
SELECT
    delivered.transaction_id, delivered.customer_id, delivered.product_id,
    quantity_sold, price_per_unit,
    delivered.transaction_date, delivered.salesperson_id, delivered.payment_method,
    delivered.store_id
FROM cleaned_sales
WHERE batch_no IS NULL
