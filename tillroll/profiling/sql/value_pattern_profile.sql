-- uses: cleaned_sales
SELECT
    column_name,
    text.regexp_replace('[0-9]', '9', 'g').regexp_replace('[A-Z]+', 'A', 'g')
        .regexp_replace('[a-z]+', 'a', 'g') AS pattern,
    count(*) AS row_count,
    count(*) FILTER (
        CASE column_name
            WHEN 'quantity_sold' THEN quantity IS NULL
            WHEN 'price_per_unit' THEN price IS NULL
            WHEN 'transaction_date' THEN day IS NULL
        END
    ) AS unreadable_rows
FROM (
    SELECT
        delivered.*, s.quantity_sold AS quantity, s.price_per_unit AS price,
        s.transaction_date AS day
    FROM cleaned_sales AS s
    WHERE s.batch_no IS NULL
) UNPIVOT INCLUDE NULLS (
    text FOR column_name IN (
        transaction_id, customer_id, product_id, quantity_sold, price_per_unit, transaction_date,
        salesperson_id, payment_method, store_id
    )
)
GROUP BY ALL
