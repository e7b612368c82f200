SELECT fdm4_store, catalog_id, sku, kind, style_code, color_code, size_code, price, stock FROM ({{mixed_desired}}) m
