-- uses: product_daily_metrics
-- First five product-day rows by date and product, null product first.
SELECT * FROM product_daily_metrics ORDER BY date ASC, product_id ASC NULLS FIRST LIMIT 5
