-- Event ids on several rows: copies, versions and files.
WITH v AS (
  SELECT DISTINCT event_id, user_id, session_id, event_type, page_url, product_id, price, quantity, event_timestamp
  FROM shop_events WHERE event_id IS NOT NULL
)
SELECT e.event_id, count(*) AS copies, (SELECT count(*) FROM v WHERE v.event_id = e.event_id) AS versions,
  count(DISTINCT file_name) AS files
FROM shop_events e WHERE e.event_id IS NOT NULL GROUP BY e.event_id HAVING count(*) > 1
