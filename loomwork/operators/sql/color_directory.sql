-- Classified colours and who sells them.
WITH c AS (SELECT unnest(color_class) FROM config_record WHERE color_class IS NOT NULL),
v AS (SELECT color_code, count(DISTINCT style_code) AS styles, count(DISTINCT fdm4_store) AS stores
      FROM ({{desired_set}}) d WHERE kind = 'variation' GROUP BY color_code)
SELECT c.color_code, color_name, light_dark, source, confidence, coalesce(styles, 0) AS styles, coalesce(stores, 0) AS stores,
       source = 'ai' AND coalesce(confidence, 0) < 0.7 AS needs_review
FROM c LEFT JOIN v ON v.color_code = c.color_code
