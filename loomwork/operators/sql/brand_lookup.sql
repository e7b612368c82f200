-- Smallest description per trimmed, non-blank mill code.
SELECT trim(mill_code, ' ') AS mill_code, min(description) AS brand
FROM erp_mill
WHERE mill_code IS NOT NULL AND trim(mill_code, ' ') <> ''
GROUP BY trim(mill_code, ' ')
