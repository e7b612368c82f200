-- Desired rows with a price, with the store tier name.
SELECT d.*, t.tier_name FROM ({{desired_set}}) d
LEFT JOIN store_tier t ON t.fdm4_store = d.fdm4_store
WHERE d.price IS NOT NULL
