-- uses: measure_values
SELECT
    column_name,
    count(value) AS value_count,
    count(present) - count(value) AS null_count,
    count(DISTINCT value) + CAST(null_count > 0 AS INT) AS unique_values,
    avg(value) AS mean_value,
    stddev_samp(value) AS std_value,
    CAST(min(value) AS DOUBLE) AS min_value,
    CAST(max(value) AS DOUBLE) AS max_value,
    CAST(min(value) FILTER (reached >= 0.25) AS DOUBLE) AS p25,
    CAST(min(value) FILTER (reached >= 0.5) AS DOUBLE) AS p50,
    CAST(min(value) FILTER (reached >= 0.75) AS DOUBLE) AS p75,
    CASE WHEN min_value < max_value
        THEN avg(centred ** 3) / avg(centred ** 2) ** 1.5 END AS skewness,
    CASE WHEN min_value < max_value THEN avg(centred ** 4) / avg(centred ** 2) ** 2 - 3 END
        AS kurtosis
FROM (SELECT unnest(['quantity_sold', 'price_per_unit', 'total_amount']) AS column_name)
LEFT JOIN (
    SELECT
        column_name, value, 1 AS present,
        value - avg(value) OVER (PARTITION BY column_name) AS centred,
        cume_dist() OVER (PARTITION BY column_name, value IS NULL ORDER BY value) AS reached
    FROM measure_values WHERE batch_no IS NULL
) USING (column_name)
GROUP BY column_name
