-- Newest complete exchanges per session that fit 20 exchanges and 16384 bytes.
WITH r AS (SELECT DISTINCT conv_id, turn, role, text FROM conversations),
p AS (SELECT *, lead(role) OVER w AS next_role, lead(text) OVER w AS next_text, lead(turn) OVER w AS next_turn,
             row_number() OVER w AS n
      FROM r WINDOW w AS (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST)),
e AS (SELECT *, strlen(text) + strlen(next_text) AS bytes FROM p
      WHERE role = 'user' AND next_role = 'assistant' AND text IS NOT NULL AND next_text IS NOT NULL),
k AS (SELECT *, row_number() OVER w AS place, sum(bytes) OVER w AS total FROM e WINDOW w AS (PARTITION BY conv_id ORDER BY n DESC))
SELECT conv_id, CAST(row_number() OVER (PARTITION BY conv_id ORDER BY n) AS INTEGER) AS position,
       turn AS user_turn, next_turn AS assistant_turn, bytes
FROM k WHERE place <= 20 AND total <= 16384
