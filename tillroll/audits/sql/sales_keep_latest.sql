-- uses: cleaned_sales
SELECT
    transaction_id, customer_id, product_id, quantity_sold, price_per_unit, transaction_date,
    salesperson_id, payment_method, store_id, batch_no,
    count(*) OVER same_id - 1 AS superseded_rows
FROM cleaned_sales
WHERE transaction_id <> ''
WINDOW same_id AS (PARTITION BY transaction_id)
QUALIFY row_number() OVER (
    same_id ORDER BY batch_no DESC, transaction_date DESC, customer_id, product_id, quantity_sold,
        price_per_unit, salesperson_id, payment_method, store_id
) = 1
