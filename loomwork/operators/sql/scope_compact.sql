-- Scopes of each change set that no broader scope of the set contains.
WITH c AS (SELECT unnest(change_command) FROM admin_record WHERE change_command IS NOT NULL),
s AS (SELECT change_set_id, fdm4_store, product_style,
             CASE WHEN verb IN ('style_on', 'style_off') THEN 'style'
                  WHEN verb IN ('deactivate_color', 'delete_color') THEN 'color' ELSE 'option_row' END AS kind,
             CASE WHEN verb NOT IN ('style_on', 'style_off') THEN garment_color_code END AS garment_color_code,
             CASE WHEN verb IN ('save', 'deactivate', 'delete') THEN option_row END AS option_row FROM c),
cover AS (SELECT s.*, EXISTS (SELECT 1 FROM s b WHERE b.change_set_id = s.change_set_id AND b.kind = 'style'
                              AND b.fdm4_store = s.fdm4_store AND b.product_style = s.product_style) AS in_style,
                 EXISTS (SELECT 1 FROM s b WHERE b.change_set_id = s.change_set_id AND b.kind = 'color' AND b.fdm4_store = s.fdm4_store
                         AND b.product_style = s.product_style AND b.garment_color_code = s.garment_color_code) AS in_color FROM s)
SELECT change_set_id, CASE WHEN in_style THEN 'style' WHEN in_color THEN 'color' ELSE kind END AS kind, fdm4_store, product_style,
       CASE WHEN NOT in_style THEN garment_color_code END AS garment_color_code,
       CASE WHEN NOT in_style AND NOT in_color THEN option_row END AS option_row, count(*) AS commands
FROM cover GROUP BY ALL
