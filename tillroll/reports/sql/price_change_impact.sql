-- uses: stg_sales, product_version_history
WITH changes AS (
    SELECT
        product_id, valid_from AS change_date,
        lag(original_price) OVER (PARTITION BY product_id ORDER BY version_no) AS old_price,
        original_price AS new_price
    FROM product_version_history
    QUALIFY change_type = 'changed' AND old_price <> new_price
), near AS (
    SELECT changes.*, transaction_date >= change_date AS later, sale.* EXCLUDE (product_id)
    FROM changes
    LEFT JOIN stg_sales AS sale
        ON sale.product_id = changes.product_id
        AND transaction_date BETWEEN change_date - 14 AND change_date + 13
)
SELECT
    product_id, change_date, old_price, new_price,
    count(*) FILTER (NOT later) AS transactions_before,
    count(*) FILTER (later) AS transactions_after,
    CAST(coalesce(sum(quantity_sold) FILTER (NOT later), 0) AS BIGINT) AS units_before,
    CAST(coalesce(sum(quantity_sold) FILTER (later), 0) AS BIGINT) AS units_after,
    coalesce(sum(total_amount) FILTER (NOT later), 0) AS revenue_before,
    coalesce(sum(total_amount) FILTER (later), 0) AS revenue_after,
    quantile_disc(price_per_unit, 0.5) FILTER (NOT later) AS median_price_before,
    quantile_disc(price_per_unit, 0.5) FILTER (later) AS median_price_after
FROM near
GROUP BY ALL
