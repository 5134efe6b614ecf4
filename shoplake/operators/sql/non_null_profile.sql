-- Non-null values per silver column.
SELECT count(event_id) AS event_id_non_null, count(user_id) AS user_id_non_null, count(session_id) AS session_id_non_null,
  count(event_type) AS event_type_non_null, count(page_url) AS page_url_non_null, count(product_id) AS product_id_non_null,
  count(price) AS price_non_null, count(quantity) AS quantity_non_null, count(revenue) AS revenue_non_null,
  count(event_date) AS event_date_non_null, count(event_time) AS event_time_non_null, count(ingestion_time) AS ingestion_time_non_null
FROM silver_events
