-- uses: fct_sales_upsert
SELECT * FROM fct_sales_upsert WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL
