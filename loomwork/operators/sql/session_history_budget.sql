WITH r AS (
  SELECT conv_id, turn, role, CAST(coalesce(strlen(text), 0) AS INTEGER) AS bytes,
         row_number() OVER w AS rn, sum(coalesce(strlen(text), 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         count(*) OVER (PARTITION BY conv_id) AS total
  FROM conversations
  WINDOW w AS (PARTITION BY conv_id ORDER BY turn DESC, role DESC, text DESC)),
k AS (SELECT *, count(*) OVER (PARTITION BY conv_id) AS kept FROM r WHERE rn <= 20 AND cum <= 16384)
SELECT conv_id, turn, role, CAST(kept - rn + 1 AS INTEGER) AS position, bytes, total > kept AS truncated FROM k
