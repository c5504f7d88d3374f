WITH g AS (
  SELECT event_day AS day, CASE WHEN version IS NULL OR version = '' THEN 'Unknown' ELSE version END AS version,
         count(*) AS impressions, round(sum(coalesce(revenue_usd, 0)), 4) AS r
  FROM app_decoded WHERE event_name = 'ad_view' GROUP BY 1, 2),
j AS (
  SELECT g.*, p.r AS pr FROM g LEFT JOIN g p ON p.version = g.version AND p.day = g.day - 1)
SELECT day, version, CAST(impressions AS BIGINT) AS impressions, CAST(r AS DOUBLE) AS revenue,
       CAST(pr AS DOUBLE) AS previous_revenue,
       CASE WHEN pr > 0 THEN
         CAST(sign(r - pr) * ((2 * abs(CAST((r - pr) * 10000 AS BIGINT)) * 1000 + CAST(pr * 10000 AS BIGINT))
                              // (2 * CAST(pr * 10000 AS BIGINT))) AS DOUBLE) / 10
       END AS change_pct
FROM j ORDER BY version, day
