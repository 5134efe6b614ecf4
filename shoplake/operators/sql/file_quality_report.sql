-- Per landing file: rows, malformed rows, rows valid or rejected when judged alone, repeated ids.
WITH c AS (
  SELECT file_name, event_id, event_type, page_url,
    (event_id IS NULL AND user_id IS NULL AND session_id IS NULL AND event_type IS NULL AND page_url IS NULL
      AND product_id IS NULL AND price IS NULL AND quantity IS NULL AND event_timestamp IS NULL) AS malformed,
    CAST(CASE WHEN quantity IS NULL OR isnan(quantity) THEN 0
         WHEN CAST(quantity AS DOUBLE) >= 2147483647 THEN 2147483647
         WHEN CAST(quantity AS DOUBLE) <= -2147483648 THEN -2147483648
         ELSE trunc(CAST(quantity AS DOUBLE)) END AS INTEGER) AS q,
    CASE WHEN regexp_full_match(event_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(event_timestamp, '%Y-%m-%dT%H:%M:%S') END AS ts
  FROM shop_events
), v AS (
  SELECT *, COALESCE(event_type IN ('product_view', 'add_to_cart', 'purchase')
    AND NOT ((event_type = 'product_view' AND q <> 0) OR (event_type IN ('add_to_cart', 'purchase') AND q <= 0))
    AND page_url IS NOT NULL AND ts IS NOT NULL, false) AS valid
  FROM c
), ids AS (SELECT event_id, count(*) AS n FROM shop_events WHERE event_id IS NOT NULL GROUP BY event_id)
SELECT v.file_name, count(*) AS rows, count(*) FILTER (WHERE malformed) AS malformed_rows,
  count(*) FILTER (WHERE valid) AS valid_rows, count(*) FILTER (WHERE NOT valid) AS rejected_rows,
  count(*) FILTER (WHERE ids.n > 1) AS repeated_rows
FROM v LEFT JOIN ids ON v.event_id = ids.event_id GROUP BY v.file_name
