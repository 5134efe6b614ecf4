-- Daily purchase revenue and its running total.
WITH d AS (
  SELECT event_date AS date,
    CAST(COALESCE(sum(CAST(price AS DECIMAL(38,2)) * quantity) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(32,2)) AS revenue
  FROM silver_events GROUP BY event_date
)
SELECT date, revenue, CAST(sum(revenue) OVER (ORDER BY date) AS DECIMAL(38,2)) AS cumulative_revenue FROM d
