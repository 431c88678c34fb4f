-- uses: sales_against_list
SELECT
    product_category, price_tier,
    count(*) FILTER (difference < 0) AS below_list,
    count(*) FILTER (difference = 0) AS at_list,
    count(*) FILTER (difference > 0) AS above_list,
    sum(quantity_sold * greatest(-difference, 0)) AS discount_given,
    sum(quantity_sold * greatest(difference, 0)) AS markup_earned,
    quantile_disc(100e0 * difference / original_price, 0.5) AS median_difference_pct
FROM sales_against_list
GROUP BY ALL
