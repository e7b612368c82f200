SELECT coalesce(max(row_version), 0) AS version_ceiling, max(refreshed_at) AS refreshed_at,
       count(*) FILTER (WHERE is_active) AS active_rows, count(*) FILTER (WHERE NOT is_active) AS inactive_rows
FROM ({{catalog_refresh}}) s
