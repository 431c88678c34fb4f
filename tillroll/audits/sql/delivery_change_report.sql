-- uses: cleaned_sales
SELECT
    batch_no,
    count(*) AS total_rows,
    count(*) FILTER (transaction_id IS NULL OR transaction_date IS NULL) AS keyless_rows,
    coalesce(any_value(new_keys), 0) AS new_keys,
    coalesce(any_value(unchanged_keys), 0) AS unchanged_keys,
    coalesce(any_value(changed_keys), 0) AS changed_keys,
    count(DISTINCT transaction_date) AS days_touched,
    count(*) FILTER (received_on - transaction_date > 7) AS late_rows
FROM cleaned_sales
LEFT JOIN (
    SELECT
        batch_no,
        count(*) FILTER (previous IS NULL) AS new_keys,
        count(*) FILTER (previous = versions) AS unchanged_keys,
        count(*) FILTER (previous <> versions) AS changed_keys
    FROM (
        SELECT
            batch_no,
            list_sort(list(DISTINCT (
                customer_id, product_id, quantity_sold, price_per_unit, salesperson_id,
                payment_method, store_id
            ))) AS versions,
            lag(versions) OVER (
                PARTITION BY transaction_id, transaction_date ORDER BY batch_no NULLS FIRST
            ) AS previous
        FROM cleaned_sales
        WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL
        GROUP BY transaction_id, transaction_date, batch_no
    )
    GROUP BY batch_no
) USING (batch_no)
WHERE batch_no IS NOT NULL
GROUP BY batch_no
