-- Shoppers active again a number of days after their first date.
WITH a AS (SELECT DISTINCT user_id, event_date FROM silver_events WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(event_date) AS cohort_date FROM a GROUP BY user_id),
g AS (
  SELECT c.cohort_date, CAST(a.event_date - c.cohort_date AS INTEGER) AS day_offset, count(*) AS active_users
  FROM a JOIN c USING (user_id) GROUP BY ALL
)
SELECT cohort_date, day_offset, (SELECT count(*) FROM c c2 WHERE c2.cohort_date = g.cohort_date) AS cohort_size, active_users FROM g
