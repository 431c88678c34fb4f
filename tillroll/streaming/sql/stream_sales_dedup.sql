-- uses: stg_sales
WITH sales AS (SELECT * EXCLUDE (total_amount, is_bank_transfer, is_cash) FROM stg_sales)
SELECT DISTINCT * FROM sales WHERE transaction_id <> ''
UNION ALL
SELECT * FROM sales WHERE coalesce(transaction_id, '') = ''
