-- uses: stg_sales
SELECT
    count(*) AS total_records,
    CAST(min(transaction_date) AS VARCHAR) AS start_date,
    CAST(max(transaction_date) AS VARCHAR) AS end_date,
    CAST(max(transaction_date) - min(transaction_date) AS INT) AS time_span_days,
    (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM raw_sales)) AS total_customers,
    (SELECT count(*) FROM (SELECT DISTINCT product_id FROM raw_sales)) AS total_products,
    (SELECT count(*) FROM (SELECT DISTINCT store_id FROM raw_sales)) AS total_stores,
    (SELECT count(*) FROM (SELECT DISTINCT salesperson_id FROM raw_sales)) AS total_salespeople
FROM stg_sales
