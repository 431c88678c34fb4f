-- uses: checked_sales
SELECT
    * EXCLUDE (is_undated, broken),
    if(is_undated OR len(broken) > 0, 'quarantine', 'accepted') AS destination,
    nullif(array_to_string(
        list_sort(list_distinct(broken || if(is_undated, ['Invalid Dates'], []))), ';'
    ), '') AS broken_rules
FROM checked_sales
