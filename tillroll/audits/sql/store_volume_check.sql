-- uses: stg_sales, stg_stores, trading_days
WITH listed AS (
    SELECT DISTINCT store_id FROM stg_stores WHERE store_id IS NOT NULL
), counted AS (
    SELECT store_id, transaction_date AS calendar_date, count(*) AS n FROM stg_sales GROUP BY ALL
), days AS (
    SELECT store_id, calendar_date, coalesce(n, 0) AS transactions
    FROM (SELECT * FROM listed, trading_days) LEFT JOIN counted USING (store_id, calendar_date)
), chain_days AS (
    SELECT calendar_date, CAST(sum(transactions) AS BIGINT) AS chain FROM days GROUP BY ALL
), compared AS (
    SELECT
        *,
        coalesce(
            sum(transactions) OVER (PARTITION BY store_id) / nullif(sum(transactions) OVER (), 0)
                * chain,
            0
        ) AS expected
    FROM days
    JOIN (
        SELECT
            own.calendar_date, own.chain,
            coalesce(median(other.chain), (SELECT median(chain) FROM chain_days)) AS usual
        FROM chain_days AS own
        LEFT JOIN chain_days AS other ON abs(own.calendar_date - other.calendar_date) IN (7, 14, 21)
        GROUP BY own.calendar_date, own.chain
    ) USING (calendar_date)
)
SELECT
    store_id, calendar_date, transactions, expected AS expected_transactions,
    chain AS chain_transactions, usual AS usual_chain_transactions,
    CASE
        WHEN chain = 0 THEN 'chain_missing'
        WHEN store_is_off AND transactions = 0 THEN 'missing'
        WHEN store_is_off AND transactions * 1.5 < expected THEN 'low'
        WHEN store_is_off AND transactions > expected * 1.5 THEN 'high'
        WHEN chain_is_off AND chain * 1.5 < usual THEN 'chain_low'
        WHEN chain_is_off AND chain > usual * 1.5 THEN 'chain_high'
        WHEN transactions = 0 THEN 'idle'
        ELSE 'normal'
    END AS status
FROM (
    SELECT
        *,
        abs(transactions - expected) > 4 * sqrt(greatest(transactions, expected)) AS store_is_off,
        abs(chain - usual) > 4 * sqrt(greatest(chain, usual)) AS chain_is_off
    FROM compared
)
UNION ALL
SELECT
    store_id, calendar_date, n, NULL, NULL, NULL,
    if(store_id IN (SELECT store_id FROM listed), 'stray_date', 'unlisted_store')
FROM counted ANTI JOIN days USING (store_id, calendar_date)
