-- Change hashes over length-prefixed component text (null distinct from '').
SELECT *,
  md5(CASE WHEN kind = 'parent' THEN concat_ws('|',
          CASE WHEN kind IS NULL THEN 'N' ELSE 'S' || strlen(kind) || ':' || kind END,
          CASE WHEN name IS NULL THEN 'N' ELSE 'S' || strlen(name) || ':' || name END,
          CASE WHEN status IS NULL THEN 'N' ELSE 'S' || strlen(status) || ':' || status END)
      ELSE concat_ws('|',
          CASE WHEN kind IS NULL THEN 'N' ELSE 'S' || strlen(kind) || ':' || kind END,
          CASE WHEN style_code IS NULL THEN 'N' ELSE 'S' || strlen(style_code) || ':' || style_code END,
          CASE WHEN color IS NULL THEN 'N' ELSE 'S' || strlen(color) || ':' || color END,
          CASE WHEN size_code IS NULL THEN 'N' ELSE 'S' || strlen(size_code) || ':' || size_code END,
          CASE WHEN active IS NULL THEN 'N' ELSE 'S' || strlen(active) || ':' || active END) END) AS structural_hash,
  md5(CASE WHEN kind = 'parent' THEN
          CASE WHEN price IS NULL THEN 'N' ELSE 'S' || strlen(CAST(CAST(price AS DECIMAL(12,4)) AS VARCHAR)) || ':' || CAST(CAST(price AS DECIMAL(12,4)) AS VARCHAR) END
      ELSE concat_ws('|',
          CASE WHEN price IS NULL THEN 'N' ELSE 'S' || strlen(CAST(CAST(price AS DECIMAL(12,4)) AS VARCHAR)) || ':' || CAST(CAST(price AS DECIMAL(12,4)) AS VARCHAR) END,
          CASE WHEN stock IS NULL THEN 'N' ELSE 'S' || strlen(CAST(CAST(stock AS DECIMAL(24,6)) AS VARCHAR)) || ':' || CAST(CAST(stock AS DECIMAL(24,6)) AS VARCHAR) END) END) AS stockprice_hash,
  md5(structural_hash || ':' || stockprice_hash) AS content_hash
FROM ({{priced_desired}}) p
