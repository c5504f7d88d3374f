WITH inst AS (
  SELECT CAST(install_time AS DATE) AS day, count(DISTINCT user_id) AS installs
  FROM app_decoded WHERE event_name = 'lf_register' AND install_time IS NOT NULL GROUP BY 1),
rev AS (
  SELECT event_day AS day, round(coalesce(sum(round(revenue_usd, 6)), 0), 4) AS revenue
  FROM app_decoded WHERE event_name = 'af_ad_view' GROUP BY 1),
j AS (
  SELECT coalesce(i.day, r.day) AS day, coalesce(installs, 0) AS installs, coalesce(revenue, 0) AS revenue
  FROM inst i FULL JOIN rev r ON i.day = r.day),
act AS (
  SELECT CAST(create_time AS DATE) AS day, count(DISTINCT user_id) AS dau,
         count(*) FILTER (WHERE event_name = 'af_ad_view') AS impressions
  FROM app_decoded WHERE create_time IS NOT NULL GROUP BY 1)
SELECT j.day, CAST(installs AS BIGINT) AS installs, CAST(revenue AS DOUBLE) AS revenue,
       CASE WHEN installs > 0 THEN
         CAST(sign(revenue) * ((2 * abs(CAST(revenue * 10000 AS BIGINT)) + installs) // (2 * installs)) AS DOUBLE) / 10000
       ELSE 0.0 END AS arpu,
       CAST(coalesce(dau, 0) AS BIGINT) AS dau, CAST(coalesce(impressions, 0) AS BIGINT) AS impressions
FROM j LEFT JOIN act ON j.day = act.day ORDER BY j.day DESC
