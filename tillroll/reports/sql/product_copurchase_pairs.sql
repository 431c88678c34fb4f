-- uses: stg_sales
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS customers
    FROM (
        SELECT DISTINCT customer_id, product_id FROM stg_sales
        WHERE quantity_sold > 0 AND product_id <> '' AND customer_id <> ''
            AND NOT regexp_full_match(customer_id, '[Cc][Uu]00000000')
    )
)
SELECT
    a.product_id AS product_a, b.product_id AS product_b,
    count(*) AS shared_customers,
    a.customers AS customers_a, b.customers AS customers_b,
    shared_customers / customers_a AS confidence_a,
    shared_customers / customers_b AS confidence_b,
    shared_customers * (SELECT count(DISTINCT customer_id) FROM bought)
        / (customers_a * customers_b) AS lift
FROM bought AS a
JOIN bought AS b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, customers_a, customers_b
HAVING shared_customers >= 5
