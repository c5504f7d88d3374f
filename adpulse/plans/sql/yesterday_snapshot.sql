WITH y AS (SELECT max(CAST(event_time AS DATE)) AS d FROM app_events),
g AS (
  SELECT count(DISTINCT CASE WHEN CAST(create_time AS DATE) = y.d THEN user_id END) AS dau,
         count(DISTINCT CASE WHEN CAST(install_time AS DATE) = y.d AND event_name = 'lf_register' THEN user_id END)
           AS installs,
         round(coalesce(sum(CASE WHEN event_day = y.d AND event_name = 'af_ad_view' THEN round(revenue_usd, 6) END), 0), 4)
           AS revenue
  FROM app_decoded, y)
SELECT CAST(dau AS BIGINT) AS dau, CAST(installs AS BIGINT) AS installs, CAST(revenue AS DOUBLE) AS revenue,
       CASE WHEN installs > 0 THEN
         CAST(sign(revenue) * ((2 * abs(CAST(revenue * 10000 AS BIGINT)) + installs) // (2 * installs)) AS DOUBLE) / 10000
       ELSE 0.0 END AS arpu
FROM g
