-- Priced rows with base price, rule price and applied rule ids.
SELECT r.*, r.price AS base_price, coalesce(f.rule_price, r.price) AS rule_price,
       coalesce(f.ids, CAST([] AS BIGINT[])) AS applied_rule_ids
FROM ({{priced_rows}}) r
JOIN (WITH RECURSIVE chain_rows AS ({{priced_rows}}), chain_rules AS ({{rules_in_force}}), {{rule_fold}}) f
  ON f.fdm4_store = r.fdm4_store AND f.catalog_id = r.catalog_id AND f.sku = r.sku
