-- Active rules whose date window holds the evaluation date.
SELECT * FROM price_rule
WHERE active AND (effective_from IS NULL OR DATE '2026-08-15' >= effective_from)
  AND (effective_until IS NULL OR DATE '2026-08-15' <= effective_until)
