-- Desired rows with the rule price as price and the pre-rule price as base_price.
SELECT * EXCLUDE (tier_name, price, rule_price, applied_rule_ids), rule_price AS price
FROM ({{apply_price_rules_full}}) a
UNION ALL BY NAME
SELECT *, CAST(NULL AS DECIMAL(12,4)) AS base_price FROM ({{desired_set}}) d WHERE price IS NULL
