-- Per date: rows, runs and rows whose id occurs more than once in silver.
WITH c AS (SELECT event_id, count(*) AS n FROM silver_events WHERE event_id IS NOT NULL GROUP BY event_id)
SELECT s.event_date, count(*) AS rows, count(DISTINCT s.ingestion_time) AS runs,
  count(*) FILTER (WHERE c.n > 1) AS duplicate_rows
FROM silver_events s LEFT JOIN c ON s.event_id = c.event_id GROUP BY s.event_date
