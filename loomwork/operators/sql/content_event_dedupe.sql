SELECT id,
       coalesce(lag(received_at) OVER w >= received_at - INTERVAL 600 SECOND, false) AS repeat,
       first_value(id) OVER w AS first_id
FROM content_event
WINDOW w AS (PARTITION BY blog_id, upper(trim(sku_parent, ' ')), payload_md5 ORDER BY received_at, id)
