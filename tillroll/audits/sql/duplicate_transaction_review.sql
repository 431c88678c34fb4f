-- uses: stg_sales
SELECT
    transaction_id,
    count(*) AS row_count,
    count(*) FILTER (copy = 1) AS version_count,
    count(DISTINCT transaction_date) AS date_count,
    CASE WHEN version_count = 1 THEN 'resent' WHEN date_count > 1 THEN 'several_dates'
        ELSE 'conflicting' END AS kind,
    coalesce(sum(total_amount), 0) AS total_revenue,
    coalesce(sum(total_amount) FILTER (copy > 1), 0) AS copied_revenue
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id, customer_id, product_id, quantity_sold, price_per_unit,
            transaction_date, salesperson_id, payment_method, store_id
    ) AS copy
    FROM stg_sales WHERE transaction_id <> ''
)
GROUP BY transaction_id
HAVING count(*) > 1
