WITH g AS (
  SELECT coalesce(country_code, 'Unknown') AS country,
         round(coalesce(sum(round(revenue_usd, 6)), 0), 4) AS revenue
  FROM app_decoded WHERE event_name = 'af_ad_view' GROUP BY 1),
k AS (SELECT country, revenue, CAST(revenue * 10000 AS BIGINT) AS r FROM g WHERE revenue > 0),
t AS (SELECT sum(r) AS tr FROM k)
SELECT country, CAST(revenue AS DOUBLE) AS revenue,
       CAST(sign(r) * ((2 * abs(r) * 1000 + tr) // (2 * tr)) AS DOUBLE) / 10 AS share_pct
FROM k, t ORDER BY revenue DESC, country
