-- First overlay generation (no prior): every slot is a row with a version in key order.
SELECT 'row' AS kind, fdm4_store, product_style, garment_color_code, option_row, position,
       row_number() OVER (ORDER BY fdm4_store, product_style, garment_color_code, option_row, position) AS row_version,
       CAST(NULL AS TIMESTAMPTZ) AS deleted_at
FROM logo_assignment
