WITH y AS (SELECT max(CAST(event_time AS DATE)) AS d FROM app_events),
g AS (
  SELECT count(DISTINCT CASE WHEN CAST(create_time AS DATE) = y.d THEN user_id END) AS dau,
         count(DISTINCT CASE WHEN CAST(install_time AS DATE) = y.d AND event_name = 'lf_register' THEN user_id END)
           AS installs,
         round(coalesce(sum(CASE WHEN event_day = y.d AND event_name = 'af_ad_view' THEN round(revenue_usd, 6) END), 0), 4)
           AS r,
         round(coalesce(sum(CASE WHEN event_day = y.d - 1 AND event_name = 'af_ad_view' THEN round(revenue_usd, 6) END), 0), 4)
           AS p
  FROM app_decoded, y),
k AS (SELECT *, CAST(r * 10000 AS BIGINT) - CAST(p * 10000 AS BIGINT) AS c, CAST(p * 10000 AS BIGINT) AS pu FROM g),
c AS (
  SELECT coalesce(country_code, 'Unknown') AS country, round(coalesce(sum(round(revenue_usd, 6)), 0), 4) AS revenue
  FROM app_decoded, y
  WHERE event_name = 'af_ad_view' AND event_day >= y.d - 6 AND event_day <= y.d GROUP BY 1),
t AS (SELECT country, row_number() OVER (ORDER BY revenue DESC, country) AS rk FROM c WHERE revenue > 0)
SELECT CAST(dau AS BIGINT) AS dau, CAST(installs AS BIGINT) AS installs, CAST(r AS DOUBLE) AS revenue,
       CASE WHEN installs > 0 THEN
         CAST(sign(r) * ((2 * abs(CAST(r * 10000 AS BIGINT)) + installs) // (2 * installs)) AS DOUBLE) / 10000
       ELSE 0.0 END AS arpu,
       CAST(p AS DOUBLE) AS previous_revenue,
       CASE WHEN p > 0 THEN CAST(sign(c) * ((2 * abs(c) * 1000 + pu) // (2 * pu)) AS DOUBLE) / 10 END AS change_pct,
       CASE WHEN p > 0 THEN CASE WHEN c > 0 THEN 'up' WHEN c < 0 THEN 'down' ELSE 'flat' END END AS direction,
       (SELECT country FROM t WHERE rk = 1) AS top_1,
       (SELECT country FROM t WHERE rk = 2) AS top_2,
       (SELECT country FROM t WHERE rk = 3) AS top_3
FROM k
