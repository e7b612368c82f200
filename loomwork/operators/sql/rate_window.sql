SELECT user_id, date_trunc('minute', ts) AS minute, count(*) AS requests,
       least(count(*), 1) AS accepted, count(*) - least(count(*), 1) AS refused
FROM events GROUP BY user_id, date_trunc('minute', ts)
