-- Rules in force plus the draft (the first inactive rule), whatever its flag and dates.
SELECT * FROM price_rule
WHERE (active AND (effective_from IS NULL OR DATE '2026-08-15' >= effective_from)
       AND (effective_until IS NULL OR DATE '2026-08-15' <= effective_until))
   OR rule_id = ({{draft_rule_id}})
