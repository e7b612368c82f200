-- Every column of the twelve input tables with its type, nulls and row count.
SELECT 'erp_style' AS table_name, 'style_code' AS column_name, 1 AS position, 'string' AS data_type, count(*) FILTER (WHERE "style_code" IS NULL) AS null_count, count(*) AS row_count FROM erp_style
UNION ALL
SELECT 'erp_style' AS table_name, 'description' AS column_name, 2 AS position, 'string' AS data_type, count(*) FILTER (WHERE "description" IS NULL) AS null_count, count(*) AS row_count FROM erp_style
UNION ALL
SELECT 'erp_style' AS table_name, 'item_status' AS column_name, 3 AS position, 'string' AS data_type, count(*) FILTER (WHERE "item_status" IS NULL) AS null_count, count(*) AS row_count FROM erp_style
UNION ALL
SELECT 'erp_style' AS table_name, 'mill_code' AS column_name, 4 AS position, 'string' AS data_type, count(*) FILTER (WHERE "mill_code" IS NULL) AS null_count, count(*) AS row_count FROM erp_style
UNION ALL
SELECT 'erp_style' AS table_name, 'product_code' AS column_name, 5 AS position, 'string' AS data_type, count(*) FILTER (WHERE "product_code" IS NULL) AS null_count, count(*) AS row_count FROM erp_style
UNION ALL
SELECT 'erp_style' AS table_name, 'origin_country' AS column_name, 6 AS position, 'string' AS data_type, count(*) FILTER (WHERE "origin_country" IS NULL) AS null_count, count(*) AS row_count FROM erp_style
UNION ALL
SELECT 'erp_style' AS table_name, 'harmonization' AS column_name, 7 AS position, 'string' AS data_type, count(*) FILTER (WHERE "harmonization" IS NULL) AS null_count, count(*) AS row_count FROM erp_style
UNION ALL
SELECT 'erp_style' AS table_name, 'vend_number' AS column_name, 8 AS position, 'string' AS data_type, count(*) FILTER (WHERE "vend_number" IS NULL) AS null_count, count(*) AS row_count FROM erp_style
UNION ALL
SELECT 'erp_style' AS table_name, 'deco_design_id' AS column_name, 9 AS position, 'string' AS data_type, count(*) FILTER (WHERE "deco_design_id" IS NULL) AS null_count, count(*) AS row_count FROM erp_style
UNION ALL
SELECT 'erp_style' AS table_name, 'street_date' AS column_name, 10 AS position, 'string' AS data_type, count(*) FILTER (WHERE "street_date" IS NULL) AS null_count, count(*) AS row_count FROM erp_style
UNION ALL
SELECT 'erp_style_color' AS table_name, 'style_code' AS column_name, 1 AS position, 'string' AS data_type, count(*) FILTER (WHERE "style_code" IS NULL) AS null_count, count(*) AS row_count FROM erp_style_color
UNION ALL
SELECT 'erp_style_color' AS table_name, 'color_code' AS column_name, 2 AS position, 'string' AS data_type, count(*) FILTER (WHERE "color_code" IS NULL) AS null_count, count(*) AS row_count FROM erp_style_color
UNION ALL
SELECT 'erp_style_color' AS table_name, 'description' AS column_name, 3 AS position, 'string' AS data_type, count(*) FILTER (WHERE "description" IS NULL) AS null_count, count(*) AS row_count FROM erp_style_color
UNION ALL
SELECT 'erp_item' AS table_name, 'item_number' AS column_name, 1 AS position, 'string' AS data_type, count(*) FILTER (WHERE "item_number" IS NULL) AS null_count, count(*) AS row_count FROM erp_item
UNION ALL
SELECT 'erp_item' AS table_name, 'upc_code' AS column_name, 2 AS position, 'string' AS data_type, count(*) FILTER (WHERE "upc_code" IS NULL) AS null_count, count(*) AS row_count FROM erp_item
UNION ALL
SELECT 'erp_item' AS table_name, 'style_code' AS column_name, 3 AS position, 'string' AS data_type, count(*) FILTER (WHERE "style_code" IS NULL) AS null_count, count(*) AS row_count FROM erp_item
UNION ALL
SELECT 'erp_item' AS table_name, 'color_code' AS column_name, 4 AS position, 'string' AS data_type, count(*) FILTER (WHERE "color_code" IS NULL) AS null_count, count(*) AS row_count FROM erp_item
UNION ALL
SELECT 'erp_item' AS table_name, 'size_code' AS column_name, 5 AS position, 'string' AS data_type, count(*) FILTER (WHERE "size_code" IS NULL) AS null_count, count(*) AS row_count FROM erp_item
UNION ALL
SELECT 'erp_item' AS table_name, 'sale_price' AS column_name, 6 AS position, 'string' AS data_type, count(*) FILTER (WHERE "sale_price" IS NULL) AS null_count, count(*) AS row_count FROM erp_item
UNION ALL
SELECT 'erp_item' AS table_name, 'retail_price' AS column_name, 7 AS position, 'string' AS data_type, count(*) FILTER (WHERE "retail_price" IS NULL) AS null_count, count(*) AS row_count FROM erp_item
UNION ALL
SELECT 'erp_item' AS table_name, 'active' AS column_name, 8 AS position, 'string' AS data_type, count(*) FILTER (WHERE "active" IS NULL) AS null_count, count(*) AS row_count FROM erp_item
UNION ALL
SELECT 'erp_item' AS table_name, 'web_active' AS column_name, 9 AS position, 'string' AS data_type, count(*) FILTER (WHERE "web_active" IS NULL) AS null_count, count(*) AS row_count FROM erp_item
UNION ALL
SELECT 'erp_item' AS table_name, 'mill_code' AS column_name, 10 AS position, 'string' AS data_type, count(*) FILTER (WHERE "mill_code" IS NULL) AS null_count, count(*) AS row_count FROM erp_item
UNION ALL
SELECT 'erp_item' AS table_name, 'product_category' AS column_name, 11 AS position, 'string' AS data_type, count(*) FILTER (WHERE "product_category" IS NULL) AS null_count, count(*) AS row_count FROM erp_item
UNION ALL
SELECT 'erp_item' AS table_name, 'item_name' AS column_name, 12 AS position, 'string' AS data_type, count(*) FILTER (WHERE "item_name" IS NULL) AS null_count, count(*) AS row_count FROM erp_item
UNION ALL
SELECT 'erp_item' AS table_name, 'origin_country' AS column_name, 13 AS position, 'string' AS data_type, count(*) FILTER (WHERE "origin_country" IS NULL) AS null_count, count(*) AS row_count FROM erp_item
UNION ALL
SELECT 'erp_item' AS table_name, 'harmonization' AS column_name, 14 AS position, 'string' AS data_type, count(*) FILTER (WHERE "harmonization" IS NULL) AS null_count, count(*) AS row_count FROM erp_item
UNION ALL
SELECT 'erp_item' AS table_name, 'item_status' AS column_name, 15 AS position, 'string' AS data_type, count(*) FILTER (WHERE "item_status" IS NULL) AS null_count, count(*) AS row_count FROM erp_item
UNION ALL
SELECT 'erp_item' AS table_name, 'ean_code' AS column_name, 16 AS position, 'string' AS data_type, count(*) FILTER (WHERE "ean_code" IS NULL) AS null_count, count(*) AS row_count FROM erp_item
UNION ALL
SELECT 'erp_item' AS table_name, 'def_cost' AS column_name, 17 AS position, 'string' AS data_type, count(*) FILTER (WHERE "def_cost" IS NULL) AS null_count, count(*) AS row_count FROM erp_item
UNION ALL
SELECT 'erp_item' AS table_name, 'weight' AS column_name, 18 AS position, 'string' AS data_type, count(*) FILTER (WHERE "weight" IS NULL) AS null_count, count(*) AS row_count FROM erp_item
UNION ALL
SELECT 'erp_price_list' AS table_name, 'item_number' AS column_name, 1 AS position, 'string' AS data_type, count(*) FILTER (WHERE "item_number" IS NULL) AS null_count, count(*) AS row_count FROM erp_price_list
UNION ALL
SELECT 'erp_price_list' AS table_name, 'base_price' AS column_name, 2 AS position, 'string' AS data_type, count(*) FILTER (WHERE "base_price" IS NULL) AS null_count, count(*) AS row_count FROM erp_price_list
UNION ALL
SELECT 'erp_price_list' AS table_name, 'sale_price' AS column_name, 3 AS position, 'string' AS data_type, count(*) FILTER (WHERE "sale_price" IS NULL) AS null_count, count(*) AS row_count FROM erp_price_list
UNION ALL
SELECT 'erp_item_balance' AS table_name, 'item_number' AS column_name, 1 AS position, 'string' AS data_type, count(*) FILTER (WHERE "item_number" IS NULL) AS null_count, count(*) AS row_count FROM erp_item_balance
UNION ALL
SELECT 'erp_item_balance' AS table_name, 'warehouse' AS column_name, 2 AS position, 'string' AS data_type, count(*) FILTER (WHERE "warehouse" IS NULL) AS null_count, count(*) AS row_count FROM erp_item_balance
UNION ALL
SELECT 'erp_item_balance' AS table_name, 'inv_bal' AS column_name, 3 AS position, 'string' AS data_type, count(*) FILTER (WHERE "inv_bal" IS NULL) AS null_count, count(*) AS row_count FROM erp_item_balance
UNION ALL
SELECT 'erp_item_balance' AS table_name, 'committed' AS column_name, 4 AS position, 'string' AS data_type, count(*) FILTER (WHERE "committed" IS NULL) AS null_count, count(*) AS row_count FROM erp_item_balance
UNION ALL
SELECT 'erp_item_balance' AS table_name, 'trans_date' AS column_name, 5 AS position, 'string' AS data_type, count(*) FILTER (WHERE "trans_date" IS NULL) AS null_count, count(*) AS row_count FROM erp_item_balance
UNION ALL
SELECT 'catalog_detail' AS table_name, 'site_id' AS column_name, 1 AS position, 'string' AS data_type, count(*) FILTER (WHERE "site_id" IS NULL) AS null_count, count(*) AS row_count FROM catalog_detail
UNION ALL
SELECT 'catalog_detail' AS table_name, 'catalog_id' AS column_name, 2 AS position, 'string' AS data_type, count(*) FILTER (WHERE "catalog_id" IS NULL) AS null_count, count(*) AS row_count FROM catalog_detail
UNION ALL
SELECT 'catalog_detail' AS table_name, 'product_id' AS column_name, 3 AS position, 'string' AS data_type, count(*) FILTER (WHERE "product_id" IS NULL) AS null_count, count(*) AS row_count FROM catalog_detail
UNION ALL
SELECT 'catalog_detail' AS table_name, 'detail_type' AS column_name, 4 AS position, 'string' AS data_type, count(*) FILTER (WHERE "detail_type" IS NULL) AS null_count, count(*) AS row_count FROM catalog_detail
UNION ALL
SELECT 'catalog_detail' AS table_name, 'detail_value' AS column_name, 5 AS position, 'string' AS data_type, count(*) FILTER (WHERE "detail_value" IS NULL) AS null_count, count(*) AS row_count FROM catalog_detail
UNION ALL
SELECT 'erp_mill' AS table_name, 'mill_code' AS column_name, 1 AS position, 'string' AS data_type, count(*) FILTER (WHERE "mill_code" IS NULL) AS null_count, count(*) AS row_count FROM erp_mill
UNION ALL
SELECT 'erp_mill' AS table_name, 'description' AS column_name, 2 AS position, 'string' AS data_type, count(*) FILTER (WHERE "description" IS NULL) AS null_count, count(*) AS row_count FROM erp_mill
UNION ALL
SELECT 'price_rule' AS table_name, 'rule_id' AS column_name, 1 AS position, 'bigint' AS data_type, count(*) FILTER (WHERE "rule_id" IS NULL) AS null_count, count(*) AS row_count FROM price_rule
UNION ALL
SELECT 'price_rule' AS table_name, 'name' AS column_name, 2 AS position, 'string' AS data_type, count(*) FILTER (WHERE "name" IS NULL) AS null_count, count(*) AS row_count FROM price_rule
UNION ALL
SELECT 'price_rule' AS table_name, 'active' AS column_name, 3 AS position, 'boolean' AS data_type, count(*) FILTER (WHERE "active" IS NULL) AS null_count, count(*) AS row_count FROM price_rule
UNION ALL
SELECT 'price_rule' AS table_name, 'stackable' AS column_name, 4 AS position, 'boolean' AS data_type, count(*) FILTER (WHERE "stackable" IS NULL) AS null_count, count(*) AS row_count FROM price_rule
UNION ALL
SELECT 'price_rule' AS table_name, 'cap_at_msrp' AS column_name, 5 AS position, 'boolean' AS data_type, count(*) FILTER (WHERE "cap_at_msrp" IS NULL) AS null_count, count(*) AS row_count FROM price_rule
UNION ALL
SELECT 'price_rule' AS table_name, 'priority' AS column_name, 6 AS position, 'int' AS data_type, count(*) FILTER (WHERE "priority" IS NULL) AS null_count, count(*) AS row_count FROM price_rule
UNION ALL
SELECT 'price_rule' AS table_name, 'stores' AS column_name, 7 AS position, 'array<string>' AS data_type, count(*) FILTER (WHERE "stores" IS NULL) AS null_count, count(*) AS row_count FROM price_rule
UNION ALL
SELECT 'price_rule' AS table_name, 'store_tiers' AS column_name, 8 AS position, 'array<string>' AS data_type, count(*) FILTER (WHERE "store_tiers" IS NULL) AS null_count, count(*) AS row_count FROM price_rule
UNION ALL
SELECT 'price_rule' AS table_name, 'styles' AS column_name, 9 AS position, 'array<string>' AS data_type, count(*) FILTER (WHERE "styles" IS NULL) AS null_count, count(*) AS row_count FROM price_rule
UNION ALL
SELECT 'price_rule' AS table_name, 'brands' AS column_name, 10 AS position, 'array<string>' AS data_type, count(*) FILTER (WHERE "brands" IS NULL) AS null_count, count(*) AS row_count FROM price_rule
UNION ALL
SELECT 'price_rule' AS table_name, 'categories' AS column_name, 11 AS position, 'array<string>' AS data_type, count(*) FILTER (WHERE "categories" IS NULL) AS null_count, count(*) AS row_count FROM price_rule
UNION ALL
SELECT 'price_rule' AS table_name, 'excl_stores' AS column_name, 12 AS position, 'array<string>' AS data_type, count(*) FILTER (WHERE "excl_stores" IS NULL) AS null_count, count(*) AS row_count FROM price_rule
UNION ALL
SELECT 'price_rule' AS table_name, 'excl_styles' AS column_name, 13 AS position, 'array<string>' AS data_type, count(*) FILTER (WHERE "excl_styles" IS NULL) AS null_count, count(*) AS row_count FROM price_rule
UNION ALL
SELECT 'price_rule' AS table_name, 'excl_brands' AS column_name, 14 AS position, 'array<string>' AS data_type, count(*) FILTER (WHERE "excl_brands" IS NULL) AS null_count, count(*) AS row_count FROM price_rule
UNION ALL
SELECT 'price_rule' AS table_name, 'excl_categories' AS column_name, 15 AS position, 'array<string>' AS data_type, count(*) FILTER (WHERE "excl_categories" IS NULL) AS null_count, count(*) AS row_count FROM price_rule
UNION ALL
SELECT 'price_rule' AS table_name, 'effect_type' AS column_name, 16 AS position, 'string' AS data_type, count(*) FILTER (WHERE "effect_type" IS NULL) AS null_count, count(*) AS row_count FROM price_rule
UNION ALL
SELECT 'price_rule' AS table_name, 'price_level_key' AS column_name, 17 AS position, 'string' AS data_type, count(*) FILTER (WHERE "price_level_key" IS NULL) AS null_count, count(*) AS row_count FROM price_rule
UNION ALL
SELECT 'price_rule' AS table_name, 'basis' AS column_name, 18 AS position, 'string' AS data_type, count(*) FILTER (WHERE "basis" IS NULL) AS null_count, count(*) AS row_count FROM price_rule
UNION ALL
SELECT 'price_rule' AS table_name, 'rounding' AS column_name, 19 AS position, 'string' AS data_type, count(*) FILTER (WHERE "rounding" IS NULL) AS null_count, count(*) AS row_count FROM price_rule
UNION ALL
SELECT 'price_rule' AS table_name, 'effect_value' AS column_name, 20 AS position, 'decimal(12,4)' AS data_type, count(*) FILTER (WHERE "effect_value" IS NULL) AS null_count, count(*) AS row_count FROM price_rule
UNION ALL
SELECT 'price_rule' AS table_name, 'floor_price' AS column_name, 21 AS position, 'decimal(12,4)' AS data_type, count(*) FILTER (WHERE "floor_price" IS NULL) AS null_count, count(*) AS row_count FROM price_rule
UNION ALL
SELECT 'price_rule' AS table_name, 'ceiling_price' AS column_name, 22 AS position, 'decimal(12,4)' AS data_type, count(*) FILTER (WHERE "ceiling_price" IS NULL) AS null_count, count(*) AS row_count FROM price_rule
UNION ALL
SELECT 'price_rule' AS table_name, 'effective_from' AS column_name, 23 AS position, 'date' AS data_type, count(*) FILTER (WHERE "effective_from" IS NULL) AS null_count, count(*) AS row_count FROM price_rule
UNION ALL
SELECT 'price_rule' AS table_name, 'effective_until' AS column_name, 24 AS position, 'date' AS data_type, count(*) FILTER (WHERE "effective_until" IS NULL) AS null_count, count(*) AS row_count FROM price_rule
UNION ALL
SELECT 'price_rule' AS table_name, 'last_previewed_at' AS column_name, 25 AS position, 'timestamp' AS data_type, count(*) FILTER (WHERE "last_previewed_at" IS NULL) AS null_count, count(*) AS row_count FROM price_rule
UNION ALL
SELECT 'store_tier' AS table_name, 'fdm4_store' AS column_name, 1 AS position, 'string' AS data_type, count(*) FILTER (WHERE "fdm4_store" IS NULL) AS null_count, count(*) AS row_count FROM store_tier
UNION ALL
SELECT 'store_tier' AS table_name, 'tier_name' AS column_name, 2 AS position, 'string' AS data_type, count(*) FILTER (WHERE "tier_name" IS NULL) AS null_count, count(*) AS row_count FROM store_tier
UNION ALL
SELECT 'store_tier' AS table_name, 'note' AS column_name, 3 AS position, 'string' AS data_type, count(*) FILTER (WHERE "note" IS NULL) AS null_count, count(*) AS row_count FROM store_tier
UNION ALL
SELECT 'store_tier' AS table_name, 'updated_at' AS column_name, 4 AS position, 'timestamp' AS data_type, count(*) FILTER (WHERE "updated_at" IS NULL) AS null_count, count(*) AS row_count FROM store_tier
UNION ALL
SELECT 'logo_assignment' AS table_name, 'fdm4_store' AS column_name, 1 AS position, 'string' AS data_type, count(*) FILTER (WHERE "fdm4_store" IS NULL) AS null_count, count(*) AS row_count FROM logo_assignment
UNION ALL
SELECT 'logo_assignment' AS table_name, 'product_style' AS column_name, 2 AS position, 'string' AS data_type, count(*) FILTER (WHERE "product_style" IS NULL) AS null_count, count(*) AS row_count FROM logo_assignment
UNION ALL
SELECT 'logo_assignment' AS table_name, 'garment_color_code' AS column_name, 3 AS position, 'string' AS data_type, count(*) FILTER (WHERE "garment_color_code" IS NULL) AS null_count, count(*) AS row_count FROM logo_assignment
UNION ALL
SELECT 'logo_assignment' AS table_name, 'design_id' AS column_name, 4 AS position, 'string' AS data_type, count(*) FILTER (WHERE "design_id" IS NULL) AS null_count, count(*) AS row_count FROM logo_assignment
UNION ALL
SELECT 'logo_assignment' AS table_name, 'logo_code' AS column_name, 5 AS position, 'string' AS data_type, count(*) FILTER (WHERE "logo_code" IS NULL) AS null_count, count(*) AS row_count FROM logo_assignment
UNION ALL
SELECT 'logo_assignment' AS table_name, 'color_scheme_id' AS column_name, 6 AS position, 'string' AS data_type, count(*) FILTER (WHERE "color_scheme_id" IS NULL) AS null_count, count(*) AS row_count FROM logo_assignment
UNION ALL
SELECT 'logo_assignment' AS table_name, 'location' AS column_name, 7 AS position, 'string' AS data_type, count(*) FILTER (WHERE "location" IS NULL) AS null_count, count(*) AS row_count FROM logo_assignment
UNION ALL
SELECT 'logo_assignment' AS table_name, 'background' AS column_name, 8 AS position, 'string' AS data_type, count(*) FILTER (WHERE "background" IS NULL) AS null_count, count(*) AS row_count FROM logo_assignment
UNION ALL
SELECT 'logo_assignment' AS table_name, 'image_url' AS column_name, 9 AS position, 'string' AS data_type, count(*) FILTER (WHERE "image_url" IS NULL) AS null_count, count(*) AS row_count FROM logo_assignment
UNION ALL
SELECT 'logo_assignment' AS table_name, 'updated_by' AS column_name, 10 AS position, 'string' AS data_type, count(*) FILTER (WHERE "updated_by" IS NULL) AS null_count, count(*) AS row_count FROM logo_assignment
UNION ALL
SELECT 'logo_assignment' AS table_name, 'name_override' AS column_name, 11 AS position, 'string' AS data_type, count(*) FILTER (WHERE "name_override" IS NULL) AS null_count, count(*) AS row_count FROM logo_assignment
UNION ALL
SELECT 'logo_assignment' AS table_name, 'catalog_id' AS column_name, 12 AS position, 'string' AS data_type, count(*) FILTER (WHERE "catalog_id" IS NULL) AS null_count, count(*) AS row_count FROM logo_assignment
UNION ALL
SELECT 'logo_assignment' AS table_name, 'option_row' AS column_name, 13 AS position, 'int' AS data_type, count(*) FILTER (WHERE "option_row" IS NULL) AS null_count, count(*) AS row_count FROM logo_assignment
UNION ALL
SELECT 'logo_assignment' AS table_name, 'position' AS column_name, 14 AS position, 'smallint' AS data_type, count(*) FILTER (WHERE "position" IS NULL) AS null_count, count(*) AS row_count FROM logo_assignment
UNION ALL
SELECT 'logo_assignment' AS table_name, 'optional' AS column_name, 15 AS position, 'boolean' AS data_type, count(*) FILTER (WHERE "optional" IS NULL) AS null_count, count(*) AS row_count FROM logo_assignment
UNION ALL
SELECT 'logo_assignment' AS table_name, 'cost_override' AS column_name, 16 AS position, 'decimal(12,2)' AS data_type, count(*) FILTER (WHERE "cost_override" IS NULL) AS null_count, count(*) AS row_count FROM logo_assignment
UNION ALL
SELECT 'logo_assignment' AS table_name, 'sort_order' AS column_name, 17 AS position, 'int' AS data_type, count(*) FILTER (WHERE "sort_order" IS NULL) AS null_count, count(*) AS row_count FROM logo_assignment
UNION ALL
SELECT 'logo_assignment' AS table_name, 'active' AS column_name, 18 AS position, 'boolean' AS data_type, count(*) FILTER (WHERE "active" IS NULL) AS null_count, count(*) AS row_count FROM logo_assignment
UNION ALL
SELECT 'logo_assignment' AS table_name, 'updated_at' AS column_name, 19 AS position, 'timestamp' AS data_type, count(*) FILTER (WHERE "updated_at" IS NULL) AS null_count, count(*) AS row_count FROM logo_assignment
UNION ALL
SELECT 'content_event' AS table_name, 'id' AS column_name, 1 AS position, 'bigint' AS data_type, count(*) FILTER (WHERE "id" IS NULL) AS null_count, count(*) AS row_count FROM content_event
UNION ALL
SELECT 'content_event' AS table_name, 'received_at' AS column_name, 2 AS position, 'timestamp' AS data_type, count(*) FILTER (WHERE "received_at" IS NULL) AS null_count, count(*) AS row_count FROM content_event
UNION ALL
SELECT 'content_event' AS table_name, 'source' AS column_name, 3 AS position, 'string' AS data_type, count(*) FILTER (WHERE "source" IS NULL) AS null_count, count(*) AS row_count FROM content_event
UNION ALL
SELECT 'content_event' AS table_name, 'env' AS column_name, 4 AS position, 'string' AS data_type, count(*) FILTER (WHERE "env" IS NULL) AS null_count, count(*) AS row_count FROM content_event
UNION ALL
SELECT 'content_event' AS table_name, 'blog_id' AS column_name, 5 AS position, 'int' AS data_type, count(*) FILTER (WHERE "blog_id" IS NULL) AS null_count, count(*) AS row_count FROM content_event
UNION ALL
SELECT 'content_event' AS table_name, 'fdm4_store' AS column_name, 6 AS position, 'string' AS data_type, count(*) FILTER (WHERE "fdm4_store" IS NULL) AS null_count, count(*) AS row_count FROM content_event
UNION ALL
SELECT 'content_event' AS table_name, 'sku_parent' AS column_name, 7 AS position, 'string' AS data_type, count(*) FILTER (WHERE "sku_parent" IS NULL) AS null_count, count(*) AS row_count FROM content_event
UNION ALL
SELECT 'content_event' AS table_name, 'payload_md5' AS column_name, 8 AS position, 'string' AS data_type, count(*) FILTER (WHERE "payload_md5" IS NULL) AS null_count, count(*) AS row_count FROM content_event
UNION ALL
SELECT 'content_event' AS table_name, 'payload' AS column_name, 9 AS position, 'string' AS data_type, count(*) FILTER (WHERE "payload" IS NULL) AS null_count, count(*) AS row_count FROM content_event
UNION ALL
SELECT 'sync_run' AS table_name, 'id' AS column_name, 1 AS position, 'bigint' AS data_type, count(*) FILTER (WHERE "id" IS NULL) AS null_count, count(*) AS row_count FROM sync_run
UNION ALL
SELECT 'sync_run' AS table_name, 'op' AS column_name, 2 AS position, 'string' AS data_type, count(*) FILTER (WHERE "op" IS NULL) AS null_count, count(*) AS row_count FROM sync_run
UNION ALL
SELECT 'sync_run' AS table_name, 'env' AS column_name, 3 AS position, 'string' AS data_type, count(*) FILTER (WHERE "env" IS NULL) AS null_count, count(*) AS row_count FROM sync_run
UNION ALL
SELECT 'sync_run' AS table_name, 'status' AS column_name, 4 AS position, 'string' AS data_type, count(*) FILTER (WHERE "status" IS NULL) AS null_count, count(*) AS row_count FROM sync_run
UNION ALL
SELECT 'sync_run' AS table_name, 'requested_by' AS column_name, 5 AS position, 'string' AS data_type, count(*) FILTER (WHERE "requested_by" IS NULL) AS null_count, count(*) AS row_count FROM sync_run
UNION ALL
SELECT 'sync_run' AS table_name, 'payload' AS column_name, 6 AS position, 'string' AS data_type, count(*) FILTER (WHERE "payload" IS NULL) AS null_count, count(*) AS row_count FROM sync_run
UNION ALL
SELECT 'sync_run' AS table_name, 'requested_at' AS column_name, 7 AS position, 'timestamp' AS data_type, count(*) FILTER (WHERE "requested_at" IS NULL) AS null_count, count(*) AS row_count FROM sync_run
UNION ALL
SELECT 'sync_run' AS table_name, 'started_at' AS column_name, 8 AS position, 'timestamp' AS data_type, count(*) FILTER (WHERE "started_at" IS NULL) AS null_count, count(*) AS row_count FROM sync_run
UNION ALL
SELECT 'sync_run' AS table_name, 'finished_at' AS column_name, 9 AS position, 'timestamp' AS data_type, count(*) FILTER (WHERE "finished_at" IS NULL) AS null_count, count(*) AS row_count FROM sync_run
UNION ALL
SELECT 'sync_run' AS table_name, 'rows_loaded' AS column_name, 10 AS position, 'bigint' AS data_type, count(*) FILTER (WHERE "rows_loaded" IS NULL) AS null_count, count(*) AS row_count FROM sync_run
UNION ALL
SELECT 'sync_run' AS table_name, 'refresh_version' AS column_name, 11 AS position, 'bigint' AS data_type, count(*) FILTER (WHERE "refresh_version" IS NULL) AS null_count, count(*) AS row_count FROM sync_run
UNION ALL
SELECT 'sync_run' AS table_name, 'note' AS column_name, 12 AS position, 'string' AS data_type, count(*) FILTER (WHERE "note" IS NULL) AS null_count, count(*) AS row_count FROM sync_run
UNION ALL
SELECT 'sync_run' AS table_name, 'error' AS column_name, 13 AS position, 'string' AS data_type, count(*) FILTER (WHERE "error" IS NULL) AS null_count, count(*) AS row_count FROM sync_run
