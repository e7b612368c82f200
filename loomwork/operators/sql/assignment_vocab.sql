WITH per AS (
  SELECT location, count(*) AS uses, lower(trim(location, ' ')) AS group_key,
         coalesce(list(DISTINCT background ORDER BY background) FILTER (WHERE background IS NOT NULL AND trim(background, ' ') <> ''), []) AS backgrounds
  FROM logo_assignment WHERE active AND location IS NOT NULL AND trim(location, ' ') <> '' GROUP BY location),
g AS (SELECT group_key, sum(uses) AS group_uses, arg_min(location, (-uses, location)) AS canonical FROM per GROUP BY group_key)
SELECT per.location, per.uses, per.group_key, CAST(g.group_uses AS BIGINT) AS group_uses, g.canonical, per.backgrounds
FROM per JOIN g ON g.group_key = per.group_key
