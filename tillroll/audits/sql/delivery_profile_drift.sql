-- uses: measure_values
SELECT
    compared AS batch_no, column_name,
    avg(CAST(value IS NULL AS INT)) FILTER (is_own) AS null_share,
    avg(CAST(value IS NULL AS INT)) FILTER (NOT is_own) AS baseline_null_share,
    avg(value) FILTER (is_own) AS mean_value,
    avg(value) FILTER (NOT is_own) AS baseline_mean,
    max(abs(gap)) AS ks_distance
FROM (
    SELECT
        *,
        count(value) FILTER (is_own) OVER up_to / nullif(count(value) FILTER (is_own) OVER pair, 0)
            - count(value) FILTER (NOT is_own) OVER up_to
                / nullif(count(value) FILTER (NOT is_own) OVER pair, 0) AS gap
    FROM (
        SELECT
            column_name, value, batch_no IS NOT NULL AS is_own,
            unnest(if(is_own, [batch_no], (SELECT list(DISTINCT batch_no) FROM sales_increments)))
                AS compared
        FROM measure_values
    )
    WINDOW
        pair AS (PARTITION BY compared, column_name),
        up_to AS (PARTITION BY compared, column_name ORDER BY value)
)
GROUP BY ALL
