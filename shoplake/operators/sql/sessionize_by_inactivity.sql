-- Sessions rebuilt from event times with a 30-minute inactivity gap.
WITH e AS (
  SELECT user_id, session_id, epoch(CAST(event_date AS TIMESTAMP)) + (CAST(substr(event_time, 1, 2) AS BIGINT) * 3600
    + CAST(substr(event_time, 4, 2) AS BIGINT) * 60 + CAST(substr(event_time, 7, 2) AS BIGINT)) AS ts
  FROM silver_events WHERE user_id IS NOT NULL
), p AS (
  SELECT DISTINCT user_id, ts FROM e
), f AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
    OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800 THEN 1 ELSE 0 END AS new FROM p
), n AS (
  SELECT user_id, ts, sum(new) OVER (PARTITION BY user_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn FROM f
)
SELECT e.user_id, make_timestamptz(CAST(min(e.ts) AS BIGINT) * 1000000) AS session_start,
  make_timestamptz(CAST(max(e.ts) AS BIGINT) * 1000000) AS session_end, count(*) AS events,
  count(DISTINCT e.session_id) AS given_sessions
FROM e JOIN n ON e.user_id = n.user_id AND e.ts = n.ts GROUP BY e.user_id, n.sn
