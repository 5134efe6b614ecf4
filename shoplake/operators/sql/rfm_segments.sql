-- Recency, frequency and monetary scores of buyers.
WITH b AS (
  SELECT user_id, CAST((SELECT max(event_date) FROM silver_events) + 1 - max(event_date) AS INTEGER) AS recency_days,
    count(*) AS frequency, CAST(sum(CAST(price AS DECIMAL(38,2)) * quantity) AS DECIMAL(32,2)) AS monetary
  FROM silver_events WHERE event_type = 'purchase' AND user_id IS NOT NULL GROUP BY user_id
), n AS (SELECT count(*) AS n FROM b)
SELECT user_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (SELECT count(*) FROM b b2 WHERE b2.recency_days > b.recency_days) / n) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (SELECT count(*) FROM b b2 WHERE b2.frequency < b.frequency) / n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (SELECT count(*) FROM b b2 WHERE b2.monetary < b.monetary) / n) AS INTEGER) AS m_score
FROM b, n
