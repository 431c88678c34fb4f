-- uses: stg_sales, current_sales
SELECT
    transaction_date, store_id,
    count(*) FILTER (NOT is_after) AS transactions_before,
    count(*) FILTER (is_after) AS transactions_after,
    coalesce(sum(total_amount) FILTER (NOT is_after), 0) AS revenue_before,
    coalesce(sum(total_amount) FILTER (is_after), 0) AS revenue_after,
    revenue_after - revenue_before AS revenue_change
FROM (
    SELECT *, false AS is_after FROM stg_sales
    UNION ALL BY NAME
    SELECT *, true AS is_after FROM current_sales
)
GROUP BY transaction_date, store_id
HAVING revenue_change <> 0 OR transactions_before <> transactions_after
