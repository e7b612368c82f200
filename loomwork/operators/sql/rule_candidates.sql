-- Priced rows some in-force rule targets (effects not checked).
SELECT r.fdm4_store, r.catalog_id, r.sku
FROM ({{priced_rows}}) r
WHERE EXISTS (
  SELECT 1 FROM ({{rules_in_force}}) ru
  WHERE ((coalesce(len(ru.stores), 0) = 0 AND coalesce(len(ru.store_tiers), 0) = 0)
         OR list_contains(coalesce(ru.stores, []), r.fdm4_store)
         OR (r.tier_name IS NOT NULL AND list_contains(coalesce(ru.store_tiers, []), r.tier_name)))
    AND (coalesce(len(ru.styles), 0) = 0 OR list_contains(ru.styles, upper(trim(r.style_code, ' '))))
    AND (coalesce(len(ru.brands), 0) = 0 OR (r.brand IS NOT NULL AND list_contains(ru.brands, r.brand)))
    AND (coalesce(len(ru.categories), 0) = 0 OR (r.category IS NOT NULL AND list_contains(ru.categories, r.category)))
    AND (coalesce(len(ru.excl_stores), 0) = 0 OR NOT list_contains(ru.excl_stores, r.fdm4_store))
    AND (coalesce(len(ru.excl_styles), 0) = 0 OR NOT list_contains(ru.excl_styles, upper(trim(r.style_code, ' '))))
    AND (coalesce(len(ru.excl_brands), 0) = 0 OR (r.brand IS NOT NULL AND NOT list_contains(ru.excl_brands, r.brand)))
    AND (coalesce(len(ru.excl_categories), 0) = 0 OR (r.category IS NOT NULL AND NOT list_contains(ru.excl_categories, r.category))))
