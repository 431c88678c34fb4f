-- uses: cleaned_sales
SELECT
    store_id,
    count(*) AS total_rows,
    count(*) - count(days) AS misdated_rows,
    count(*) FILTER (days > 7) AS late_rows,
    coalesce(sum(total_amount) FILTER (days > 7), 0) AS late_revenue,
    quantile_disc(days, 0.5) AS p50_days,
    quantile_disc(days, 0.9) AS p90_days,
    quantile_disc(days, 0.99) AS p99_days,
    max(days) AS max_days
FROM (
    SELECT
        *,
        CASE WHEN transaction_date <= received_on
            THEN CAST(received_on - transaction_date AS INT) END AS days
    FROM cleaned_sales
    WHERE batch_no IS NOT NULL
)
GROUP BY store_id
