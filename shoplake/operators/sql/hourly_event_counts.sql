-- Events and distinct shoppers per date, hour and type.
SELECT event_date, CAST(substr(event_time, 1, 2) AS INTEGER) AS hour, event_type, count(*) AS events,
  count(DISTINCT user_id) AS users
FROM silver_events GROUP BY ALL
