-- Every sale received, trimmed and typed, with the row as delivered beside it.
-- uses: received_sales
SELECT
    trim(r.transaction_id, ' ') AS transaction_id,
    trim(r.customer_id, ' ') AS customer_id,
    trim(r.product_id, ' ') AS product_id,
    quantity AS quantity_sold,
    price AS price_per_unit,
    CAST(quantity * CAST(price AS DECIMAL(28, 2)) AS DECIMAL(28, 2)) AS total_amount,
    day AS transaction_date,
    trim(r.salesperson_id, ' ') AS salesperson_id,
    trim(r.payment_method, ' ') AS payment_method,
    trim(r.store_id, ' ') AS store_id,
    r.payment_method = 'Bank Transfer' AS is_bank_transfer,
    r.payment_method = 'Cash' AS is_cash,
    r.batch_no,
    r.received_on,
    r AS delivered
FROM (
    SELECT
        r,
        CASE WHEN regexp_full_match(quantity_sold, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(quantity_sold AS INT) END AS quantity,
        CASE WHEN regexp_full_match(price_per_unit, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(price_per_unit AS DECIMAL(18, 2)) END AS price,
        string_split(transaction_date, '/') AS mdy,
        CASE WHEN regexp_full_match(transaction_date, '\d{1,2}/\d{1,2}/\d{2}')
            THEN TRY_CAST(
                if(mdy[3] >= '70', '19', '20') || mdy[3] || '-' || mdy[1] || '-' || mdy[2] AS DATE
            ) END AS day
    FROM received_sales AS r
)
