-- Base price and six percent-of-base level prices per price-list row.
SELECT item_number, base,
       CAST(round(base * p1 * 0.01, 2) AS DECIMAL(12,2)) AS corp1,
       CAST(round(base * p2 * 0.01, 2) AS DECIMAL(12,2)) AS corp2,
       CAST(round(base * p3 * 0.01, 2) AS DECIMAL(12,2)) AS corp3,
       CAST(round(base * p4 * 0.01, 2) AS DECIMAL(12,2)) AS wholesale,
       CAST(round(base * p5 * 0.01, 2) AS DECIMAL(12,2)) AS employee,
       CAST(round(base * p6 * 0.01, 2) AS DECIMAL(12,2)) AS msrp
FROM (
  SELECT trim(item_number, ' ') AS item_number,
         CASE WHEN regexp_full_match(trim(base_price, ' '), '[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(trim(base_price, ' ') AS DECIMAL(12,4)) END AS base,
         CASE WHEN regexp_full_match(split_part(sale_price, ';', 1), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(split_part(sale_price, ';', 1) AS DECIMAL(20,8)) END AS p1,
         CASE WHEN regexp_full_match(split_part(sale_price, ';', 2), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(split_part(sale_price, ';', 2) AS DECIMAL(20,8)) END AS p2,
         CASE WHEN regexp_full_match(split_part(sale_price, ';', 3), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(split_part(sale_price, ';', 3) AS DECIMAL(20,8)) END AS p3,
         CASE WHEN regexp_full_match(split_part(sale_price, ';', 4), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(split_part(sale_price, ';', 4) AS DECIMAL(20,8)) END AS p4,
         CASE WHEN regexp_full_match(split_part(sale_price, ';', 5), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(split_part(sale_price, ';', 5) AS DECIMAL(20,8)) END AS p5,
         CASE WHEN regexp_full_match(split_part(sale_price, ';', 6), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(split_part(sale_price, ';', 6) AS DECIMAL(20,8)) END AS p6
  FROM erp_price_list
  WHERE item_number IS NOT NULL AND trim(item_number, ' ') <> ''
) pl
