-- uses: stg_sales, stg_stores
SELECT *, row_number() OVER (ORDER BY total_revenue DESC, manager_id) AS revenue_rank
FROM (
    SELECT manager_id, min(manager_name) AS manager_name, count(DISTINCT store_id) AS store_count
    FROM stg_stores WHERE manager_id IS NOT NULL GROUP BY manager_id
) AS m, LATERAL (
    SELECT
        count(*) AS total_transactions,
        count(DISTINCT customer_id) AS unique_customers,
        count(DISTINCT salesperson_id) AS unique_salespeople,
        coalesce(sum(total_amount), 0) AS total_revenue
    FROM stg_sales
    JOIN (SELECT DISTINCT store_id, manager_id FROM stg_stores) AS runs USING (store_id)
    WHERE runs.manager_id = m.manager_id
)
