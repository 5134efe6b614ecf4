-- One surviving raw row per event id.
SELECT event_id, user_id, session_id, event_type, page_url, product_id, price, quantity, event_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY event_timestamp ASC NULLS LAST, user_id ASC NULLS LAST,
    session_id ASC NULLS LAST, event_type ASC NULLS LAST, page_url ASC NULLS LAST, product_id ASC NULLS LAST,
    price ASC NULLS LAST, quantity ASC NULLS LAST) AS rn
  FROM shop_events) WHERE rn = 1
