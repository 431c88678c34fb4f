-- uses: stg_sales, stg_stores
SELECT
    listed.store_id, listed_rows,
    count(s.store_id) AS total_transactions,
    count(*) FILTER (s.store_id <> listed.store_id) AS repaired_transactions,
    coalesce(sum(total_amount), 0) AS total_revenue,
    coalesce(sum(total_amount) FILTER (s.store_id <> listed.store_id), 0) AS repaired_revenue
FROM (
    SELECT
        replace(upper(regexp_replace(store_id, '[^A-Za-z0-9]', '', 'g')), 'O', '0') AS folded,
        min(store_id) AS store_id, count(*) AS listed_rows
    FROM stg_stores GROUP BY folded
) AS listed
LEFT JOIN stg_sales AS s
    ON replace(upper(regexp_replace(s.store_id, '[^A-Za-z0-9]', '', 'g')), 'O', '0') = folded
WHERE folded <> ''
GROUP BY ALL
