-- Events of the request log linked by request id.
request_journeys AS (
  SELECT *, CASE WHEN shown_at IS NOT NULL THEN 'shown' WHEN loaded_at IS NOT NULL THEN 'loaded' ELSE 'not_loaded' END AS outcome
  FROM (
    SELECT request_id,
      first(user_id ORDER BY event_time, user_id) FILTER (WHERE user_id IS NOT NULL) AS user_id,
      first(placement ORDER BY event_time, placement) FILTER (WHERE placement IS NOT NULL) AS placement,
      min(event_time) FILTER (WHERE event_name = 'ad_request') AS requested_at,
      min(event_time) FILTER (WHERE event_name = 'ad_load' AND result = 'success') AS loaded_at,
      min(event_time) FILTER (WHERE event_name = 'ad_show' AND result = 'success') AS shown_at,
      min(event_time) FILTER (WHERE event_name = 'ad_click') AS clicked_at,
      min(event_time) FILTER (WHERE event_name = 'ad_reward') AS rewarded_at,
      min(event_time) FILTER (WHERE event_name = 'ad_close') AS closed_at
    FROM ad_requests
    WHERE request_id IS NOT NULL AND event_name IN ('ad_request', 'ad_load', 'ad_show', 'ad_click', 'ad_reward', 'ad_close')
    GROUP BY request_id))
