-- Rejected refined events per event date and reason.
-- uses: refine_events
SELECT event_date, status AS reason, count(*) AS rejected FROM refine_events WHERE status <> 'valid' GROUP BY ALL
