-- Distinct raw quantities with whole units and rows.
SELECT quantity,
  CAST(CASE WHEN quantity IS NULL OR isnan(quantity) THEN 0 WHEN CAST(quantity AS DOUBLE) >= 2147483647 THEN 2147483647
    WHEN CAST(quantity AS DOUBLE) <= -2147483648 THEN -2147483648 ELSE trunc(CAST(quantity AS DOUBLE)) END AS INTEGER) AS quantity_int,
  count(*) AS rows
FROM shop_events GROUP BY quantity
