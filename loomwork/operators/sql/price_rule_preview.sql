-- Variations the draft rule targets: price now and with the draft switched on.
WITH targeted AS (
  SELECT r.* FROM ({{priced_rows}}) r, (SELECT * FROM price_rule WHERE rule_id = ({{draft_rule_id}})) ru
  WHERE r.kind = 'variation'
    AND ((coalesce(len(ru.stores), 0) = 0 AND coalesce(len(ru.store_tiers), 0) = 0)
         OR list_contains(coalesce(ru.stores, []), r.fdm4_store)
         OR (r.tier_name IS NOT NULL AND list_contains(coalesce(ru.store_tiers, []), r.tier_name)))
    AND (coalesce(len(ru.styles), 0) = 0 OR list_contains(ru.styles, upper(trim(r.style_code, ' '))))
    AND (coalesce(len(ru.brands), 0) = 0 OR (r.brand IS NOT NULL AND list_contains(ru.brands, r.brand)))
    AND (coalesce(len(ru.categories), 0) = 0 OR (r.category IS NOT NULL AND list_contains(ru.categories, r.category)))
    AND (coalesce(len(ru.excl_stores), 0) = 0 OR NOT list_contains(ru.excl_stores, r.fdm4_store))
    AND (coalesce(len(ru.excl_styles), 0) = 0 OR NOT list_contains(ru.excl_styles, upper(trim(r.style_code, ' '))))
    AND (coalesce(len(ru.excl_brands), 0) = 0 OR (r.brand IS NOT NULL AND NOT list_contains(ru.excl_brands, r.brand)))
    AND (coalesce(len(ru.excl_categories), 0) = 0 OR (r.category IS NOT NULL AND NOT list_contains(ru.excl_categories, r.category)))
), cur AS (WITH RECURSIVE chain_rows AS (SELECT * FROM targeted), chain_rules AS ({{rules_in_force}}), {{rule_fold}}),
   nxt AS (WITH RECURSIVE chain_rows AS (SELECT * FROM targeted), chain_rules AS ({{rules_with_draft}}), {{rule_fold}})
SELECT t.fdm4_store, t.catalog_id, t.sku, t.price AS base_price,
       coalesce(c.rule_price, t.price) AS current_price, coalesce(n.rule_price, t.price) AS new_price,
       CAST(coalesce(n.rule_price, t.price) - coalesce(c.rule_price, t.price) AS DECIMAL(12,4)) AS delta,
       coalesce(t.msrp IS NOT NULL AND coalesce(n.rule_price, t.price) > t.msrp, false) AS above_msrp
FROM targeted t
JOIN cur c ON c.fdm4_store = t.fdm4_store AND c.catalog_id = t.catalog_id AND c.sku = t.sku
JOIN nxt n ON n.fdm4_store = t.fdm4_store AND n.catalog_id = t.catalog_id AND n.sku = t.sku
