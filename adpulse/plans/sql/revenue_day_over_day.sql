WITH y AS (SELECT max(CAST(event_time AS DATE)) AS d FROM app_events),
g AS (
  SELECT round(coalesce(sum(CASE WHEN event_day = y.d THEN round(revenue_usd, 6) END), 0), 4) AS r,
         round(coalesce(sum(CASE WHEN event_day = y.d - 1 THEN round(revenue_usd, 6) END), 0), 4) AS p
  FROM app_decoded, y WHERE event_name = 'af_ad_view'),
k AS (SELECT r, p, CAST(r * 10000 AS BIGINT) - CAST(p * 10000 AS BIGINT) AS c, CAST(p * 10000 AS BIGINT) AS pu FROM g)
SELECT CAST(r AS DOUBLE) AS revenue, CAST(p AS DOUBLE) AS previous_revenue,
       CASE WHEN p > 0 THEN CAST(sign(c) * ((2 * abs(c) * 1000 + pu) // (2 * pu)) AS DOUBLE) / 10 END AS change_pct,
       CASE WHEN p > 0 THEN CASE WHEN c > 0 THEN 'up' WHEN c < 0 THEN 'down' ELSE 'flat' END END AS direction
FROM k
