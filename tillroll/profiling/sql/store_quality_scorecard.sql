-- uses: checked_sales
SELECT
    trim(store_id, ' ') AS store_id,
    count(*) AS total_rows,
    count(*) FILTER ('Invalid Dates' IN broken) AS invalid_dates,
    count(*) FILTER ('Future Dates' IN broken) AS future_dates,
    count(*) FILTER ('Invalid Amounts' IN broken) AS invalid_amounts,
    count(*) FILTER ('Invalid Quantity Sold' IN broken) AS invalid_quantity,
    count(*) FILTER ('Invalid Price per Unit' IN broken) AS invalid_price,
    count(*) FILTER ('Duplicate Records' IN broken) AS duplicate_records,
    count(*) FILTER (len(broken) > 0) AS bad_rows,
    bad_rows / total_rows AS bad_share
FROM checked_sales
GROUP BY trim(store_id, ' ')
