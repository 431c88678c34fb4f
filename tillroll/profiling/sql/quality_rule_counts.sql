-- uses: quality_rule_violations
SELECT rule_name, count(*) AS violating_rows, count(DISTINCT transaction_id) AS violating_ids
FROM quality_rule_violations
GROUP BY rule_name
