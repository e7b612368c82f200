-- One variation per (store, catalog, barcode): cheapest pre-sale price first;
-- remaining ties go by every other column, nulls first.
SELECT * EXCLUDE (rn, has_levels) FROM (
  SELECT *, row_number() OVER (PARTITION BY fdm4_store, catalog_id, sku
            ORDER BY pre_price ASC NULLS LAST, color_code, size_code, item_number,
                     style_code NULLS FIRST, color NULLS FIRST, price NULLS FIRST, stock NULLS FIRST,
                     active NULLS FIRST, brand NULLS FIRST, category NULLS FIRST, cost NULLS FIRST, has_levels,
                     base NULLS FIRST, corp1 NULLS FIRST, corp2 NULLS FIRST, corp3 NULLS FIRST,
                     wholesale NULLS FIRST, employee NULLS FIRST, msrp NULLS FIRST, price_source NULLS FIRST) AS rn
  FROM ({{variation_candidates}}) c
) r WHERE rn = 1
