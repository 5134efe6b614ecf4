-- uses: refine_events
-- Product ids of valid events missing from the catalogue.
SELECT product_id, count(*) AS events, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  min(event_date) AS first_date, max(event_date) AS last_date
FROM refine_events r WHERE status = 'valid' AND product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = r.product_id)
GROUP BY product_id
