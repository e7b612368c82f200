SELECT fdm4_store, catalog_id, sku, current_price, new_price, delta
FROM ({{price_rule_preview}}) p WHERE delta <> 0
ORDER BY abs(delta) DESC, fdm4_store, catalog_id, sku LIMIT 50
