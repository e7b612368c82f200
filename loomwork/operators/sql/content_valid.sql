SELECT *, upper(trim(sku_parent, ' ')) AS sku FROM content_event
WHERE json_valid(payload) AND sku_parent IS NOT NULL AND upper(trim(sku_parent, ' ')) <> ''
