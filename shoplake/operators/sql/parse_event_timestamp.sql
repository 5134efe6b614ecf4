-- Distinct raw time texts with their strict parse.
WITH g AS (SELECT event_timestamp, count(*) AS rows FROM shop_events GROUP BY event_timestamp),
p AS (SELECT *, CASE WHEN regexp_full_match(event_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
  THEN try_strptime(event_timestamp, '%Y-%m-%dT%H:%M:%S') END AS ts FROM g)
SELECT event_timestamp, timezone('UTC', ts) AS event_ts, CAST(ts AS DATE) AS event_date, strftime(ts, '%H:%M:%S') AS event_time, rows FROM p
