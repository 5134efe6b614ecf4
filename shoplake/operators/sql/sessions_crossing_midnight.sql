-- Sessions per start date and those spanning several dates.
WITH s AS (SELECT user_id, session_id, min(event_date) AS date, count(DISTINCT event_date) AS dates FROM silver_events GROUP BY ALL)
SELECT date, count(*) AS sessions, count(*) FILTER (WHERE dates > 1) AS crossing FROM s GROUP BY date
