WITH r AS (
  SELECT device_id, event_time, event_name, revenue_usd,
         CASE WHEN event_time - lag(event_time) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM app_decoded WHERE device_id IS NOT NULL WINDOW w AS (PARTITION BY device_id ORDER BY event_time)),
s AS (
  SELECT *, sum(starts) OVER (PARTITION BY device_id ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS session_no FROM r)
SELECT device_id, CAST(session_no AS BIGINT) AS session_no, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE event_name = 'ad_view') AS impressions,
       CAST(round(coalesce(sum(revenue_usd) FILTER (WHERE event_name = 'ad_view'), 0), 4) AS DOUBLE) AS revenue
FROM s GROUP BY device_id, session_no ORDER BY device_id, session_no
