WITH i AS (
  SELECT device_id, coalesce(revenue_usd, 0) AS revenue, rank() OVER (PARTITION BY device_id, event_day ORDER BY event_time) AS position
  FROM app_decoded WHERE event_name = 'ad_view' AND device_id IS NOT NULL)
SELECT position, count(*) AS impressions, count(DISTINCT device_id) AS devices, CAST(sum(revenue) AS DOUBLE) AS revenue,
       CAST(sum(revenue) AS DOUBLE) * 1000 / count(*) AS ecpm
FROM i GROUP BY position ORDER BY position
