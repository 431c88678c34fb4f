-- The stream ends where one batch over all sales does.
-- uses: quality_rule_counts
SELECT * FROM quality_rule_counts
