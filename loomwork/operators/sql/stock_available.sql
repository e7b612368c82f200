-- Latest snapshot per (item, warehouse), smallest available on a tied date,
-- summed over warehouses.
SELECT item_number, CAST(count(*) AS INTEGER) AS warehouses, CAST(sum(available) AS DECIMAL(24,6)) AS stock
FROM (
  SELECT item_number, warehouse, min(available) AS available
  FROM (
    SELECT item_number, warehouse, d, available,
           max(d) OVER (PARTITION BY item_number, warehouse) AS latest
    FROM (
      SELECT item_number, warehouse,
             CASE WHEN regexp_full_match(trans_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN TRY_CAST(trans_date AS DATE) END AS d,
             greatest(0,
               coalesce(CASE WHEN regexp_full_match(trim(inv_bal, ' '), '-?[0-9]+(\.[0-9]+)?')
                             THEN TRY_CAST(trim(inv_bal, ' ') AS DECIMAL(24,6)) END, 0)
             - coalesce(CASE WHEN regexp_full_match(trim("committed", ' '), '-?[0-9]+(\.[0-9]+)?')
                             THEN TRY_CAST(trim("committed", ' ') AS DECIMAL(24,6)) END, 0)) AS available
      FROM erp_item_balance
    ) b
    WHERE d IS NOT NULL
  ) x
  WHERE d = latest
  GROUP BY item_number, warehouse
) w
GROUP BY item_number
