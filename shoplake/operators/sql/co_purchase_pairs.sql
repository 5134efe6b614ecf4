-- Unordered product pairs of type purchase in the same session, with session counts.
WITH i AS (
  SELECT DISTINCT user_id, session_id, product_id FROM silver_events
  WHERE event_type = 'purchase' AND user_id IS NOT NULL AND session_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS sessions
FROM i a JOIN i b ON a.user_id = b.user_id AND a.session_id = b.session_id AND a.product_id < b.product_id
GROUP BY ALL
