-- Purchase prices against catalogue list prices.
SELECT s.product_id, p.list_price, count(*) AS purchases,
  count(*) FILTER (WHERE s.price < p.list_price) AS below_list,
  count(*) FILTER (WHERE s.price = p.list_price) AS at_list,
  count(*) FILTER (WHERE s.price > p.list_price) AS above_list,
  min(s.price) AS min_price, max(s.price) AS max_price
FROM silver_events s JOIN products p ON s.product_id = p.product_id
WHERE s.event_type = 'purchase' AND p.list_price IS NOT NULL GROUP BY ALL
