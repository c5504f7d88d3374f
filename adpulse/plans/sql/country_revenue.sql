WITH g AS (
  SELECT coalesce(country_code, 'Unknown') AS country, count(*) AS impressions,
         round(coalesce(sum(round(revenue_usd, 6)), 0), 4) AS revenue
  FROM app_decoded WHERE event_name = 'af_ad_view' GROUP BY 1)
SELECT country, CAST(impressions AS BIGINT) AS impressions, CAST(revenue AS DOUBLE) AS revenue
FROM g WHERE revenue > 0 ORDER BY revenue DESC, country
