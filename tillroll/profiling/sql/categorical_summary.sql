WITH counted AS (
    SELECT
        column_name,
        trim(spelling, ' ') AS value,
        count(*) AS n,
        count(*) FILTER (spelling LIKE ' %' OR spelling LIKE '% ') AS padded
    FROM raw_sales UNPIVOT INCLUDE NULLS (
        spelling FOR column_name
        IN (customer_id, product_id, salesperson_id, payment_method, store_id)
    )
    GROUP BY ALL
)
SELECT
    column_name,
    CAST(coalesce(sum(n) FILTER (value IS NULL), 0) AS BIGINT) AS null_count,
    CAST(coalesce(sum(n) FILTER (value = ''), 0) AS BIGINT) AS empty_count,
    CAST(sum(padded) AS BIGINT) AS padded_count,
    count(*) FILTER (value <> '') AS unique_values,
    count(*) FILTER (value <> '' AND n = 1) AS single_use_values,
    first(value ORDER BY n DESC, value) FILTER (value <> '') AS top_value,
    max(n) FILTER (value <> '') / sum(n) AS top_share
FROM counted
GROUP BY column_name
