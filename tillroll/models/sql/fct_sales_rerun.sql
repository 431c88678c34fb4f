-- uses: priced_sales, fct_sales_build
SELECT *, 1 AS run_no FROM fct_sales_build WHERE transaction_id IS NULL OR transaction_date IS NULL
UNION ALL
SELECT * EXCLUDE (batch_no, is_next), 2 AS run_no FROM priced_sales WHERE is_next
