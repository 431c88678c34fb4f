-- uses: placed_sales
SELECT
    region, last_day,
    count(*) AS total_transactions,
    CAST(sum(quantity_sold) AS BIGINT) AS total_units,
    sum(total_amount) AS total_revenue
FROM (SELECT *, transaction_date + CAST(unnest(range(7)) AS INT) AS last_day FROM placed_sales)
WHERE last_day IS NOT NULL
GROUP BY ALL
