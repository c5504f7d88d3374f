WITH i AS (
  SELECT event_day AS day, coalesce(country_code, 'Unknown') AS country, coalesce(ad_placement, 'other') AS placement,
         coalesce(revenue_usd, 0) AS revenue
  FROM app_decoded WHERE event_name = 'ad_view'),
r AS (
  SELECT CASE grouping(day, country, placement) WHEN 0 THEN 'day_country_placement' WHEN 1 THEN 'day_country'
              ELSE 'day' END AS level,
         day, country, placement, count(*) AS impressions, sum(revenue) AS rv
  FROM i GROUP BY GROUPING SETS ((day, country, placement), (day, country), (day)))
SELECT level, day, country, placement, CAST(impressions AS BIGINT) AS impressions, CAST(round(rv, 4) AS DOUBLE) AS revenue
FROM r
UNION ALL
SELECT 'total', CAST(NULL AS DATE), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(count(*) AS BIGINT),
       CAST(coalesce(round(sum(revenue), 4), 0) AS DOUBLE) FROM i
ORDER BY day NULLS LAST, country NULLS FIRST, placement NULLS FIRST
