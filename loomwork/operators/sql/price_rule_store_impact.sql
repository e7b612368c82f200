SELECT p.fdm4_store, count(*) AS affected,
       EXISTS (SELECT 1 FROM store_tier t WHERE t.fdm4_store = p.fdm4_store AND t.tier_name = 'MSRP') AS frozen
FROM ({{price_rule_preview}}) p WHERE delta <> 0
GROUP BY p.fdm4_store ORDER BY affected DESC, p.fdm4_store LIMIT 30
