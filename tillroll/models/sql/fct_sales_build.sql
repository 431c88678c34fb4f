-- uses: priced_sales
SELECT * EXCLUDE (batch_no, is_next) FROM priced_sales WHERE batch_no IS NULL AND NOT is_next
