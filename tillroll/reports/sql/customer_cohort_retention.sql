-- uses: stg_sales, trading_days
WITH dated AS (
    SELECT
        *,
        CAST(date_trunc('month', min(transaction_date) OVER (PARTITION BY customer_id)) AS DATE)
            AS cohort_month,
        CAST(date_diff('month', cohort_month, transaction_date) AS INT) AS months_since
    FROM stg_sales
    WHERE customer_id <> '' AND transaction_date IN (SELECT calendar_date FROM trading_days)
), months AS (
    SELECT
        cohort_month, cohort_size,
        CAST(unnest(range(1 + date_diff('month', cohort_month, last_day))) AS INT) AS months_since
    FROM (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL),
        (SELECT max(calendar_date) AS last_day FROM trading_days)
)
SELECT
    cohort_month, months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    100 * active_customers / cohort_size AS retention_pct,
    coalesce(sum(total_amount), 0) AS total_revenue
FROM months LEFT JOIN dated USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_size
