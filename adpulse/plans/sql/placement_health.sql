WITH l AS (
  SELECT placement, count(*) AS loads, count(*) FILTER (WHERE outcome = 'failed') AS load_failed
  FROM ad_decoded WHERE event_name = 'ad_load' GROUP BY placement),
a AS (
  SELECT ad_placement, count(*) AS impressions, sum(coalesce(revenue_usd, 0)) AS r
  FROM app_decoded WHERE event_name = 'ad_view' GROUP BY ad_placement),
j AS (
  SELECT CASE WHEN l.loads IS NOT NULL THEN l.placement ELSE a.ad_placement END AS placement,
         l.loads, l.load_failed, a.impressions, a.r
  FROM l FULL JOIN a ON l.placement IS NOT DISTINCT FROM a.ad_placement)
SELECT placement, CAST(coalesce(loads, 0) AS BIGINT) AS loads,
       CASE WHEN loads > 0 THEN CAST((2 * load_failed * 10000 + loads) // (2 * loads) AS DOUBLE) / 100 END AS failure_pct,
       CAST(coalesce(impressions, 0) AS BIGINT) AS impressions,
       CAST(coalesce(round(r, 4), 0) AS DOUBLE) AS revenue,
       CASE WHEN impressions <> 0 THEN CAST(sign(r) * ((2 * abs(CAST(r * 10000000000 AS HUGEINT)) + 1000 * impressions) // (2000 * impressions)) AS DOUBLE) / 10000 END AS ecpm
FROM j ORDER BY revenue DESC, placement NULLS FIRST
