-- For each complete key the rows of its latest source, and every row with an incomplete key.
-- uses: cleaned_sales
SELECT * EXCLUDE (received_on, delivered)
FROM cleaned_sales
QUALIFY transaction_id IS NULL OR transaction_date IS NULL
    OR rank() OVER (
        PARTITION BY transaction_id, transaction_date ORDER BY batch_no DESC NULLS LAST
    ) = 1
