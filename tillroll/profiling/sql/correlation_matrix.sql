-- uses: stg_sales
SELECT
    names[a] AS column_a, names[b] AS column_b,
    (
        SELECT CASE WHEN min(v[a]) < max(v[a]) AND min(v[b]) < max(v[b]) THEN corr(v[a], v[b]) END
        FROM (
            SELECT [coalesce(x, 0) FOR x IN [quantity_sold, price_per_unit, total_amount]] AS v
            FROM stg_sales
        )
    ) AS correlation
FROM (
    SELECT
        ['quantity_sold', 'price_per_unit', 'total_amount'] AS names,
        unnest([1, 1, 1, 2, 2, 2, 3, 3, 3]) AS a,
        unnest([1, 2, 3, 1, 2, 3, 1, 2, 3]) AS b
)
