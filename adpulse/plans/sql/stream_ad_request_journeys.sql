WITH known AS (
  SELECT request_id, min(event_time) AS began_at,
         min(event_time) FILTER (WHERE event_name = 'ad_close' OR event_name = 'ad_load' AND result = 'failed') AS ended_at
  FROM ad_requests
  WHERE request_id IS NOT NULL AND event_name IN ('ad_request', 'ad_load', 'ad_show', 'ad_click', 'ad_reward', 'ad_close') GROUP BY request_id)
SELECT j.request_id, j.user_id, j.placement, j.requested_at, j.loaded_at, j.shown_at, j.clicked_at, j.rewarded_at, j.closed_at, j.outcome,
       NOT coalesce(ended_at <= began_at + INTERVAL 10 MINUTE, false) AS timed_out
FROM request_journeys j JOIN known USING (request_id) ORDER BY j.request_id
