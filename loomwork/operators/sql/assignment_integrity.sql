WITH g AS (
  SELECT fdm4_store, product_style, garment_color_code, option_row,
         max(CASE WHEN position = 1 THEN 1 ELSE 0 END) AS has_primary,
         max(CASE WHEN position = 1 AND active THEN 1 ELSE 0 END) AS active_primary,
         count(*) FILTER (WHERE position > 1 AND active) AS active_companions
  FROM logo_assignment GROUP BY ALL),
gs AS (SELECT fdm4_store, sum(CASE WHEN active_primary = 0 THEN active_companions ELSE 0 END) AS orphan_companions,
              count(*) FILTER (WHERE has_primary = 1 AND active_primary = 0) AS inactive_primary_groups
       FROM g GROUP BY fdm4_store),
rs AS (SELECT fdm4_store, count(*) AS rows, count(*) FILTER (WHERE active) AS active_rows,
              count(*) FILTER (WHERE position NOT BETWEEN 1 AND 3 OR option_row NOT BETWEEN 1 AND 999) AS bad_position,
              max(updated_at) AS latest_update
       FROM logo_assignment GROUP BY fdm4_store),
per AS (SELECT rs.fdm4_store, rs.rows, rs.active_rows, rs.bad_position, coalesce(gs.orphan_companions, 0) AS orphan_companions,
               coalesce(gs.inactive_primary_groups, 0) AS inactive_primary_groups, rs.latest_update
        FROM rs LEFT JOIN gs ON gs.fdm4_store = rs.fdm4_store)
SELECT * FROM per
UNION ALL
SELECT NULL, sum(rows), sum(active_rows), sum(bad_position), sum(orphan_companions), sum(inactive_primary_groups),
       max(latest_update) FROM per
