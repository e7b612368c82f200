SELECT rule_id, reason IS NULL AS valid, reason FROM (
  SELECT rule_id, CASE
    WHEN effect_type IS NULL OR effect_type NOT IN ('percent','flat','set_price','price_level','margin_over_cost') THEN 'unknown_effect'
    WHEN effect_type = 'price_level' AND (price_level_key IS NULL OR price_level_key NOT IN ('msrp','corp1','corp2','corp3','wholesale','employee','base')) THEN 'level_key'
    WHEN effect_type <> 'price_level' AND effect_value IS NULL THEN 'value_required'
    WHEN abs(effect_value) > 9999999 THEN 'value_range'
    WHEN effect_type = 'set_price' AND effect_value <= 0 THEN 'set_price_positive'
    WHEN effect_type = 'margin_over_cost' AND effect_value <= 0 THEN 'margin_positive'
    WHEN effect_type = 'percent' AND (effect_value <= -100 OR effect_value > 1000) THEN 'percent_range'
    WHEN floor_price IS NOT NULL AND (floor_price < 0 OR floor_price > 9999999) THEN 'floor_range'
    WHEN ceiling_price IS NOT NULL AND (ceiling_price < 0 OR ceiling_price > 9999999) THEN 'ceiling_range'
    WHEN floor_price IS NOT NULL AND ceiling_price IS NOT NULL AND ceiling_price < floor_price THEN 'ceiling_below_floor'
    WHEN effect_type IN ('percent','flat') AND lower(trim(coalesce(basis, 'current'), ' ')) NOT IN ('current','msrp','corp1','corp2','corp3','wholesale','employee','base') THEN 'basis'
    WHEN lower(trim(coalesce(rounding, 'none'), ' ')) NOT IN ('none','99','95','00') THEN 'rounding'
    WHEN effective_until < effective_from THEN 'dates'
  END AS reason FROM price_rule) x
