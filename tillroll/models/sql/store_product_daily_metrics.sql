-- uses: fact
SELECT
    transaction_date, store_id, product_id, product_category,
    count(*) AS total_transactions,
    CAST(sum(quantity_sold) AS BIGINT) AS total_units,
    sum(total_amount) AS total_revenue,
    count(DISTINCT customer_id) AS unique_customers,
    count(DISTINCT product_id) AS unique_products,
    avg(total_amount) AS avg_transaction_value,
    sum(if(is_bank_transfer, total_amount, 0)) AS bank_transfer_revenue,
    sum(if(is_cash, total_amount, 0)) AS cash_revenue,
    avg(price_per_unit) AS avg_selling_price,
    max(price_per_unit) AS max_selling_price,
    min(price_per_unit) AS min_selling_price
FROM fact
GROUP BY ALL
