-- Per-session metrics; the type map is rendered as key-sorted text.
WITH e AS (
  SELECT *, epoch(CAST(event_date AS TIMESTAMP)) + (CAST(substr(event_time, 1, 2) AS BIGINT) * 3600
    + CAST(substr(event_time, 4, 2) AS BIGINT) * 60 + CAST(substr(event_time, 7, 2) AS BIGINT)) AS ts
  FROM silver_events
), t AS (
  SELECT user_id, session_id, event_type, count(*) AS n FROM e GROUP BY ALL
), m AS (
  SELECT user_id, session_id, string_agg(event_type || '=' || n, ',' ORDER BY event_type) AS type_map FROM t GROUP BY ALL
), g AS (
  SELECT user_id, session_id, min(event_date) AS event_date, count(*) AS total_events,
    arg_min(event_type, (ts, event_type)) AS first_event_type,
    arg_max(event_type, (ts, event_type)) AS last_event_type,
    count(DISTINCT event_type) AS unique_event_types, min(ts) AS s, max(ts) AS f
  FROM e GROUP BY ALL
)
SELECT g.user_id, g.session_id, event_date, CAST(total_events AS BIGINT) AS total_events, first_event_type, last_event_type,
  CAST(unique_event_types AS BIGINT) AS unique_event_types,
  strftime(make_timestamp(CAST(s AS BIGINT) * 1000000), '%H:%M:%S') AS session_start_time,
  strftime(make_timestamp(CAST(f AS BIGINT) * 1000000), '%H:%M:%S') AS session_end_time,
  CAST(f - s AS BIGINT) AS session_duration_seconds,
  CASE WHEN g.user_id IS NOT NULL AND g.session_id IS NOT NULL THEN type_map END AS event_count_per_type
FROM g JOIN m ON g.user_id IS NOT DISTINCT FROM m.user_id AND g.session_id IS NOT DISTINCT FROM m.session_id
