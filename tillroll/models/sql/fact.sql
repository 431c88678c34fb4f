-- The fact that metrics are taken from, unless a statement puts another in its place.
-- uses: fct_sales_build
SELECT * FROM fct_sales_build
