SELECT 'day' AS period, user_id, date_trunc('day', ts) AS period_start, count(*) AS requests,
       sum(coalesce(value, 0.0)) AS tokens, sum(coalesce(value, 0.0)) > 1000 AS over_cap
FROM events GROUP BY user_id, date_trunc('day', ts)
UNION ALL
SELECT 'month', CAST(NULL AS BIGINT), date_trunc('month', ts), count(*), sum(coalesce(value, 0.0)),
       sum(coalesce(value, 0.0)) > 1000000
FROM events GROUP BY date_trunc('month', ts)
