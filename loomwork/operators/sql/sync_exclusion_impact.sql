-- Live variations that each active sync exclusion covers.
WITH x AS (SELECT * FROM (SELECT unnest(sync_exclusion) FROM config_record WHERE sync_exclusion IS NOT NULL) y WHERE active),
v AS (SELECT fdm4_store, style_code FROM ({{desired_set}}) d WHERE kind = 'variation')
SELECT exclusion_id, x.fdm4_store, x.style_code, count(v.fdm4_store) AS products, count(DISTINCT v.style_code) AS styles,
       CASE WHEN count(v.fdm4_store) = 0 THEN 'no_match'
            WHEN trim(coalesce(x.style_code, ''), ' ') = '' AND scope = 'pricing' THEN 'prices' ELSE 'all' END AS effect
FROM x LEFT JOIN v ON v.fdm4_store = x.fdm4_store
  AND (trim(coalesce(x.style_code, ''), ' ') = '' OR upper(trim(v.style_code, ' ')) = upper(trim(x.style_code, ' ')))
GROUP BY exclusion_id, x.fdm4_store, x.style_code, scope
