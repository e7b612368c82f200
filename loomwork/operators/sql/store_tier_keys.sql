-- Store pricing tier and the price level it reads.
SELECT fdm4_store, tier_name,
       CASE tier_name WHEN 'Level 1 (Corp 1)' THEN 'corp1' WHEN 'Level 2 (Corp 2)' THEN 'corp2'
            WHEN 'Level 3 (Corp 3)' THEN 'corp3' WHEN 'Wholesale' THEN 'wholesale'
            WHEN 'Employee' THEN 'employee' END AS level_key
FROM store_tier
