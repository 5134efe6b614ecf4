-- Session ids shared by shoppers or spread over dates.
SELECT session_id, count(DISTINCT user_id) AS users, count(DISTINCT event_date) AS dates, count(*) AS events
FROM silver_events WHERE session_id IS NOT NULL GROUP BY session_id
HAVING count(DISTINCT user_id) > 1 OR count(DISTINCT event_date) > 1
