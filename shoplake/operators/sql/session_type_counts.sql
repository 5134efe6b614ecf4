-- Rows per session and event type.
SELECT user_id, session_id, event_type, count(*) AS events FROM silver_events GROUP BY ALL
