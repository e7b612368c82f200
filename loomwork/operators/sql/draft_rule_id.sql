SELECT coalesce(min(CASE WHEN NOT active THEN rule_id END), min(rule_id)) FROM price_rule
