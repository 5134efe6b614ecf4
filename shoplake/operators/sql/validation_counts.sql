-- Refined events per status.
-- uses: refine_events
SELECT status, count(*) AS events FROM refine_events GROUP BY status
