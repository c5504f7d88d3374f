WITH g AS (
  SELECT event_day AS day, coalesce(ad_placement, 'other') AS placement, count(*) AS impressions,
         sum(coalesce(revenue_usd, 0)) AS r
  FROM app_decoded WHERE event_name = 'ad_view' GROUP BY 1, 2)
SELECT day, placement, CAST(impressions AS BIGINT) AS impressions, CAST(round(r, 4) AS DOUBLE) AS revenue,
       CAST(sign(r) * ((2 * abs(CAST(r * 10000000000 AS HUGEINT)) + 1000 * impressions) // (2000 * impressions)) AS DOUBLE) / 10000
         AS ecpm
FROM g ORDER BY day, placement
