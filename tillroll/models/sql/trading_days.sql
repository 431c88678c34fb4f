-- Every day of the periods in which the chain was trading.
-- uses: stg_sales
WITH sized AS (
    SELECT transaction_date AS day, count(*) AS n
    FROM stg_sales WHERE transaction_date IS NOT NULL GROUP BY ALL
), typical AS (
    SELECT n FROM sized QUALIFY 2 * sum(n) OVER (ORDER BY n) >= sum(n) OVER ()
), busy AS (
    SELECT *, coalesce(day - lag(day) OVER (ORDER BY day) > 31, true) AS opens
    FROM sized WHERE 10 * n >= (SELECT min(n) FROM typical)
), periods AS (
    SELECT min(day) AS first_day, max(day) AS last_day
    FROM (SELECT *, count_if(opens) OVER (ORDER BY day) AS period FROM busy)
    GROUP BY period
    QUALIFY count(*) >= 7 OR sum(n) = max(sum(n)) OVER ()
)
SELECT CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS calendar_date
FROM periods
