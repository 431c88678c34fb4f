-- Fact rows of every sale received, once for each export of the catalogue.
-- uses: cleaned_sales, cleaned_catalogues
SELECT
    transaction_id,
    transaction_date,
    CAST(date_trunc('month', transaction_date) AS DATE) AS transaction_month,
    customer_id, product_id, store_id, salesperson_id,
    quantity_sold, price_per_unit, total_amount,
    original_price AS product_original_price,
    product_category,
    CAST(CAST(price_per_unit AS DECIMAL(19, 2)) - original_price AS DECIMAL(19, 2))
        AS price_difference,
    100 * CAST(price_difference AS DOUBLE) / nullif(original_price, 0) AS price_difference_pct,
    payment_method, is_bank_transfer, is_cash, batch_no, is_next
FROM (SELECT *, unnest([false, true]) AS is_next FROM cleaned_sales)
LEFT JOIN cleaned_catalogues USING (product_id, is_next)
