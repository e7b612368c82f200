SELECT blog_id, sku, fdm4_store, name, description, short_description, images, payload_md5, updated_at, events
FROM ({{content_latest_full}}) l
