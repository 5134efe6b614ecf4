-- Distinct shoppers per date and over the seven dates ending on it.
WITH d AS (SELECT DISTINCT event_date AS date FROM silver_events),
a AS (SELECT DISTINCT user_id, event_date FROM silver_events WHERE user_id IS NOT NULL)
SELECT d.date,
  (SELECT count(DISTINCT user_id) FROM a WHERE a.event_date = d.date) AS daily_users,
  (SELECT count(DISTINCT user_id) FROM a WHERE a.event_date BETWEEN d.date - 6 AND d.date) AS weekly_users
FROM d
