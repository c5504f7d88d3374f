WITH g AS (
  SELECT event_day AS day, CASE WHEN version IS NULL OR version = '' THEN 'Unknown' ELSE version END AS version,
         coalesce(ad_placement, 'other') AS placement, count(*) AS impressions,
         coalesce(sum(coalesce(revenue_usd, 0)), 0) AS r
  FROM app_decoded WHERE event_name = 'ad_view' GROUP BY 1, 2, 3)
SELECT day, version, placement, CAST(impressions AS BIGINT) AS impressions, CAST(round(r, 4) AS DOUBLE) AS revenue,
       CASE WHEN impressions <> 0 THEN CAST(sign(r) * ((2 * abs(CAST(r * 10000000000 AS HUGEINT)) + 1000 * impressions) // (2000 * impressions)) AS DOUBLE) / 10000 END AS ecpm
FROM g ORDER BY day, version, placement
