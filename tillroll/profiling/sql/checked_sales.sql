-- Every landed sale as delivered, with the names of the rules that it breaks as of 2024-06-01.
-- uses: cleaned_sales
SELECT
    delivered.* EXCLUDE (batch_no, received_on),
    s.transaction_date IS NULL AS is_undated,
    list_filter([
        CASE WHEN count(delivered.transaction_id) OVER same_id > 1 THEN 'Duplicate Records' END,
        CASE WHEN s.transaction_date > DATE '2024-06-01' THEN 'Future Dates' END,
        CASE WHEN least(s.quantity_sold, s.price_per_unit) <= 0 THEN 'Invalid Amounts' END,
        CASE WHEN count(delivered.transaction_id) FILTER (s.transaction_date IS NULL)
            OVER same_id > 0 THEN 'Invalid Dates' END,
        CASE WHEN s.price_per_unit IS NULL THEN 'Invalid Price per Unit' END,
        CASE WHEN s.quantity_sold IS NULL THEN 'Invalid Quantity Sold' END
    ], lambda rule: rule IS NOT NULL) AS broken
FROM cleaned_sales AS s
WHERE batch_no IS NULL
WINDOW same_id AS (PARTITION BY delivered.transaction_id)
