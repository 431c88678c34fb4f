-- Every sale received, as delivered; the landed history has a null batch_no.
SELECT *, CAST(NULL AS INT) AS batch_no, CAST(NULL AS DATE) AS received_on FROM raw_sales
UNION ALL BY NAME
SELECT * FROM sales_increments
