-- Ten products with the highest purchase revenue per date.
WITH p AS (
  SELECT event_date AS date, product_id, CAST(sum(CAST(price AS DECIMAL(38,2)) * quantity) AS DECIMAL(32,2)) AS revenue,
    count(*) AS orders
  FROM silver_events WHERE event_type = 'purchase' AND product_id IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY revenue DESC, product_id ASC) AS INTEGER) AS rank FROM p
)
SELECT date, rank, product_id, revenue, orders FROM r WHERE rank <= 10
