-- uses: stg_sales, product_categories
WITH monthly AS (
    SELECT
        product_category, product_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
        sum(quantity_sold) FILTER (quantity_sold > 0 AND price_per_unit > 0) AS units,
        sum(total_amount) FILTER (quantity_sold > 0 AND price_per_unit > 0) AS revenue,
        sum(total_amount) FILTER (quantity_sold <= 0 OR price_per_unit <= 0) AS refunds,
        sum(total_amount) AS net
    FROM stg_sales LEFT JOIN product_categories USING (product_id)
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
), paired AS (
    SELECT
        coalesce(this.product_category, prior.product_category) AS product_category,
        coalesce(this.month, CAST(prior.month + INTERVAL 1 MONTH AS DATE)) AS transaction_month,
        this.revenue, this.refunds, this.net,
        prior.revenue AS old_revenue, prior.refunds AS old_refunds, prior.net AS old_net,
        0.01 * CAST(
            CAST(prior.revenue * 100 AS HUGEINT) * (this.units - prior.units) // prior.units
            AS DECIMAL(36, 0)
        ) AS volume
    FROM monthly AS this
    FULL JOIN monthly AS prior
        ON this.product_id IS NOT DISTINCT FROM prior.product_id
        AND this.month = prior.month + INTERVAL 1 MONTH
)
SELECT
    product_category, transaction_month,
    coalesce(sum(old_net), 0) AS previous_revenue,
    coalesce(sum(volume), 0) AS volume_effect,
    coalesce(sum(revenue - old_revenue - volume), 0) AS price_effect,
    coalesce(sum(revenue) FILTER (old_revenue IS NULL), 0) AS entering_effect,
    coalesce(-sum(old_revenue) FILTER (revenue IS NULL), 0) AS leaving_effect,
    coalesce(sum(refunds), 0) - coalesce(sum(old_refunds), 0) AS returns_effect,
    coalesce(sum(net), 0) AS total_revenue
FROM paired
WHERE transaction_month <= (SELECT max(month) FROM monthly)
GROUP BY ALL
