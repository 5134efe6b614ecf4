-- Type-to-type transitions within sessions, with shares per from type.
WITH e AS (
  SELECT user_id, session_id, event_type,
    lead(event_type) OVER (PARTITION BY user_id, session_id ORDER BY event_date ASC NULLS LAST, event_time ASC NULLS LAST,
      event_type ASC NULLS LAST, event_id ASC NULLS LAST) AS nxt,
    lead(1) OVER (PARTITION BY user_id, session_id ORDER BY event_date ASC NULLS LAST, event_time ASC NULLS LAST,
      event_type ASC NULLS LAST, event_id ASC NULLS LAST) AS has_next
  FROM silver_events WHERE user_id IS NOT NULL AND session_id IS NOT NULL
), g AS (
  SELECT event_type AS from_type, nxt AS to_type, count(*) AS transitions FROM e WHERE has_next IS NOT NULL GROUP BY ALL
)
SELECT from_type, to_type, transitions, CAST(transitions AS DOUBLE) / sum(transitions) OVER (PARTITION BY from_type) AS share FROM g
