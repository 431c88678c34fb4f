-- uses: priced_sales
SELECT * EXCLUDE (is_next)
FROM priced_sales AS kept
WHERE NOT is_next AND NOT EXISTS (
    SELECT 1 FROM cleaned_sales AS later
    WHERE later.transaction_id = kept.transaction_id
        AND later.transaction_date = kept.transaction_date
        AND later.batch_no IS NOT NULL
        AND (kept.batch_no IS NULL OR later.batch_no > kept.batch_no)
)
