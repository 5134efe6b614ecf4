-- Purchases per day and the campaign of the shopper's latest campaign visit within seven days.
WITH u AS (
  SELECT *, row_number() OVER () AS id, event_date + CAST(event_time AS TIME) AS ts, split_part(page_url, '#', 1) AS page FROM silver_events
), e AS (
  SELECT *, CASE WHEN strpos(page, '?') > 0 THEN
    nullif(regexp_extract('&' || substr(page, strpos(page, '?') + 1), '&utm_source(=([^&]*))?(&|$)', 2), '') END AS campaign FROM u
), p AS (
  SELECT p.id, any_value(p.event_date) AS event_date, any_value(p.user_id) AS user_id, any_value(p.price * CAST(p.quantity AS INT)) AS amount,
    arg_max(c.campaign, {'ts': c.ts, 'campaign': c.campaign}) AS utm_source
  FROM e p LEFT JOIN e c ON c.user_id = p.user_id AND c.campaign IS NOT NULL AND c.ts <= p.ts AND c.ts >= p.ts - INTERVAL 7 DAY
  WHERE p.event_type = 'purchase' GROUP BY p.id
)
SELECT event_date, utm_source, count(*) AS orders, count(DISTINCT user_id) AS buyers, CAST(sum(amount) AS DECIMAL(32,2)) AS revenue
FROM p GROUP BY event_date, utm_source
