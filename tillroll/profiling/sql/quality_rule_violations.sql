-- uses: checked_sales
SELECT unnest(broken) AS rule_name, * EXCLUDE (is_undated, broken) FROM checked_sales
