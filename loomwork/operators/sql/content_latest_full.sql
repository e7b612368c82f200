-- Winning event per (blog, sku) by (received_at, id), with its payload.
SELECT w.blog_id, w.sku, nullif(trim(w.fdm4_store, ' '), '') AS fdm4_store,
       coalesce(json_extract_string(w.payload, '$.parent.name'), '') AS name,
       coalesce(json_extract_string(w.payload, '$.parent.description'), '') AS description,
       coalesce(json_extract_string(w.payload, '$.parent.short_description'), '') AS short_description,
       coalesce(list_filter(list_transform(CAST(json_extract(w.payload, '$.parent.images') AS JSON[]),
                                           lambda x: json_extract_string(x, '$.src')),
                            lambda x: x IS NOT NULL AND trim(x, ' ') <> ''), []) AS images,
       w.payload_md5, w.received_at AS updated_at, w.events, w.payload
FROM (SELECT *, row_number() OVER (PARTITION BY blog_id, sku ORDER BY received_at DESC, id DESC) AS rn,
             count(*) OVER (PARTITION BY blog_id, sku) AS events
      FROM ({{content_valid}}) v) w
WHERE w.rn = 1
