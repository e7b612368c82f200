SELECT fdm4_store, catalog_id, sku, structural_hash, stockprice_hash, content_hash FROM ({{hashed_desired}}) h
