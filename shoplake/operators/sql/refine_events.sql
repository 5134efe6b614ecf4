-- Refined shop events: one survivor per event id, typed and labelled.
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT event_id, user_id, session_id, event_type, page_url, product_id, price, quantity, event_timestamp,
      row_number() OVER (PARTITION BY event_id ORDER BY event_timestamp ASC NULLS LAST, user_id ASC NULLS LAST,
        session_id ASC NULLS LAST, event_type ASC NULLS LAST, page_url ASC NULLS LAST, product_id ASC NULLS LAST,
        price ASC NULLS LAST, quantity ASC NULLS LAST) AS rn
    FROM shop_events) WHERE rn = 1
), c AS (
  SELECT event_id, user_id, session_id, event_type, page_url, product_id,
    CAST(COALESCE(price, 0) AS DECIMAL(10,2)) AS price,
    CAST(CASE WHEN quantity IS NULL OR isnan(quantity) THEN 0
         WHEN CAST(quantity AS DOUBLE) >= 2147483647 THEN 2147483647
         WHEN CAST(quantity AS DOUBLE) <= -2147483648 THEN -2147483648
         ELSE trunc(CAST(quantity AS DOUBLE)) END AS INTEGER) AS quantity,
    CASE WHEN regexp_full_match(event_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(event_timestamp, '%Y-%m-%dT%H:%M:%S') END AS ts
  FROM d
), s AS (
  SELECT *,
    CASE
      WHEN event_type IS NOT NULL AND event_type NOT IN ('product_view', 'add_to_cart', 'purchase') THEN 'invalid_event_type'
      WHEN (event_type = 'product_view' AND quantity <> 0) OR (event_type IN ('add_to_cart', 'purchase') AND quantity <= 0) THEN 'invalid_quantity'
      WHEN page_url IS NULL THEN 'missing_url'
      WHEN ts IS NULL THEN 'missing_timestamp'
      WHEN event_type IS NULL AND quantity < 0 THEN 'Others'
      WHEN event_type IS NULL THEN 'missing_event_type'
      ELSE 'valid' END AS status
  FROM c
)
SELECT event_id, user_id, session_id, event_type, page_url, product_id, price, quantity,
  CASE WHEN status = 'valid' THEN CAST(CAST(price AS DECIMAL(21,2)) * CAST(quantity AS DECIMAL(21,0)) AS DECIMAL(21,2)) END AS revenue,
  CAST(ts AS DATE) AS event_date, strftime(ts, '%H:%M:%S') AS event_time, status
FROM s
