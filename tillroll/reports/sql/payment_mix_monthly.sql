-- uses: placed_sales
SELECT
    store_id, transaction_month,
    coalesce(sum(total_amount), 0) AS total_revenue,
    coalesce(sum(total_amount) FILTER (is_cash), 0) AS cash_revenue,
    coalesce(sum(total_amount) FILTER (is_bank_transfer), 0) AS bank_transfer_revenue,
    total_revenue - cash_revenue - bank_transfer_revenue AS other_revenue,
    coalesce(sum(total_amount) FILTER (
        strlen(payment_method) = length(payment_method)
        AND lower(payment_method) IN ('cash', 'bank transfer')
    ), 0) - cash_revenue - bank_transfer_revenue AS unflagged_revenue,
    100e0 * cash_revenue / nullif(total_revenue, 0) AS cash_share
FROM placed_sales
GROUP BY store_id, transaction_month
