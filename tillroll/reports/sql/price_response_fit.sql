-- uses: sales_against_list
SELECT
    product_category, row_count,
    if(abs(COLUMNS('elasticity|intercept|r_squared')) <= 1e-9, 0,
        COLUMNS('elasticity|intercept|r_squared'))
FROM (
    SELECT
        product_category,
        count(*) AS row_count,
        CASE WHEN max(x) - min(x) > 1e-13 THEN regr_slope(y, x) END AS elasticity,
        CASE WHEN elasticity IS NOT NULL THEN regr_intercept(y, x) END AS intercept,
        CASE WHEN elasticity IS NOT NULL AND min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
    FROM (
        SELECT product_category, ln(price_per_unit / original_price) AS x, ln(quantity_sold) AS y
        FROM sales_against_list
    )
    GROUP BY product_category
)
