-- uses: appended_sales_records as landed_records, landed_sales
SELECT * FROM landed_sales
