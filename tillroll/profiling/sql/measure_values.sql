-- Quantity, price and amount of every sale received, one below the other.
-- uses: cleaned_sales
SELECT
    batch_no, store_id,
    unnest(['quantity_sold', 'price_per_unit', 'total_amount']) AS column_name,
    unnest([quantity_sold, price_per_unit, total_amount]) AS value
FROM cleaned_sales
