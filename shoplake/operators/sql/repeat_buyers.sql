-- Shoppers purchasing on two or more dates.
SELECT user_id, count(DISTINCT event_date) AS purchase_days, count(*) AS orders,
  CAST(sum(CAST(price AS DECIMAL(38,2)) * quantity) AS DECIMAL(32,2)) AS revenue,
  min(event_date) AS first_purchase_date, max(event_date) AS last_purchase_date
FROM silver_events WHERE event_type = 'purchase' AND user_id IS NOT NULL
GROUP BY user_id HAVING count(DISTINCT event_date) >= 2
