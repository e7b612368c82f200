SELECT a.fdm4_store, a.catalog_id, a.sku, a.base_price, a.rule_price AS price,
       CAST(len(a.applied_rule_ids) AS INTEGER) AS rules_applied,
       coalesce((SELECT list(pr.name ORDER BY u.pos) FROM
                 (SELECT unnest(a.applied_rule_ids) AS id, generate_subscripts(a.applied_rule_ids, 1) AS pos) u
                 JOIN price_rule pr ON pr.rule_id = u.id), CAST([] AS VARCHAR[])) AS rule_names,
       a.rule_price <> a.base_price AS changed
FROM ({{apply_price_rules_full}}) a
