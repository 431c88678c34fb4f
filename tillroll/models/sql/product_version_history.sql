WITH cleaned AS (
    SELECT
        export_date,
        dense_rank() OVER (ORDER BY export_date) AS export_no,
        trim(product_id, ' ') AS product_id,
        trim(product_name, ' ') AS product_name,
        trim(product_category, ' ') AS product_category,
        trim(supplier_id, ' ') AS supplier_id,
        CASE WHEN regexp_full_match(orig_price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(orig_price AS DECIMAL(18, 2)) END AS original_price
    FROM product_exports
), listed AS (
    SELECT * FROM cleaned
    WHERE product_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY export_no, product_id
        ORDER BY original_price DESC, product_name, product_category, supplier_id
    )
), runs AS (
    SELECT
        product_id, product_name, product_category, supplier_id, original_price, run,
        min(export_date) AS valid_from, min(export_no) AS first_no, max(export_no) + 1 AS next_no
    FROM (
        SELECT *, export_no - row_number() OVER (
            PARTITION BY product_id, product_name, product_category, supplier_id, original_price
            ORDER BY export_no
        ) AS run
        FROM listed
    )
    GROUP BY ALL
)
SELECT
    product_id,
    CAST(row_number() OVER by_date AS INT) AS version_no,
    product_name, product_category, supplier_id, original_price,
    CASE
        WHEN original_price IS NULL OR original_price >= 500 THEN 'Luxury'
        WHEN original_price >= 300 THEN 'Premium'
        WHEN original_price >= 100 THEN 'Mid-Range'
        ELSE 'Budget'
    END AS price_tier,
    valid_from,
    export_date AS valid_to,
    CASE
        WHEN version_no = 1 THEN 'added'
        WHEN lag(next_no) OVER by_date = first_no THEN 'changed'
        ELSE 'returned'
    END AS change_type
FROM runs
LEFT JOIN (SELECT DISTINCT export_no, export_date FROM cleaned) ON export_no = next_no
WINDOW by_date AS (PARTITION BY product_id ORDER BY valid_from)
