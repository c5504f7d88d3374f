WITH inst AS (
  SELECT CAST(install_time AS DATE) AS day, count(DISTINCT user_id) AS installs
  FROM app_decoded WHERE event_name = 'lf_register' AND install_time IS NOT NULL GROUP BY 1),
rev AS (
  SELECT event_day AS day, round(coalesce(sum(round(revenue_usd, 6)), 0), 4) AS revenue
  FROM app_decoded WHERE event_name = 'af_ad_view' GROUP BY 1),
s AS (SELECT coalesce((SELECT sum(installs) FROM inst), 0) AS installs,
             coalesce((SELECT sum(revenue) FROM rev), 0) AS revenue)
SELECT CAST(installs AS BIGINT) AS installs, CAST(revenue AS DOUBLE) AS revenue,
       CASE WHEN installs > 0 THEN
         CAST(sign(revenue) * ((2 * abs(CAST(revenue * 10000 AS BIGINT)) + 100 * installs) // (200 * installs)) AS DOUBLE) / 100
       ELSE 0.0 END AS arpu
FROM s
