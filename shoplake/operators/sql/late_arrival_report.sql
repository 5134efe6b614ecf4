-- Rows per landing day and days between event date and landing day.
WITH p AS (
  SELECT try_strptime(regexp_extract(file_name, 'landing/[^/]+/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS fd,
    CASE WHEN regexp_full_match(event_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN try_strptime(event_timestamp, '%Y-%m-%dT%H:%M:%S') END AS ts
  FROM shop_events
)
SELECT CAST(fd AS DATE) AS file_date, CAST(CAST(fd AS DATE) - CAST(ts AS DATE) AS INTEGER) AS days_late, count(*) AS rows
FROM p WHERE ts IS NOT NULL GROUP BY ALL
