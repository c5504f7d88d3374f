WITH g AS (
  SELECT CASE WHEN af_channel IS NULL OR af_channel = '' THEN 'Organic' ELSE af_channel END AS channel,
         count(*) FILTER (WHERE event_name = 'ad_load') AS loads,
         count(*) FILTER (WHERE event_name = 'ad_show') AS shows,
         count(*) FILTER (WHERE event_name = 'ad_click') AS clicks
  FROM ad_decoded WHERE event_name IN ('ad_load', 'ad_show', 'ad_click') GROUP BY 1),
rows AS (
  SELECT channel, loads, shows, clicks, loads - shows AS lost, false AS is_total FROM g
  UNION ALL
  SELECT 'total', sum(loads), sum(shows), sum(clicks), sum(loads - shows), true FROM g HAVING count(*) > 0),
t AS (SELECT sum(loads - shows) AS tl FROM g)
SELECT channel, CAST(loads AS BIGINT) AS loads, CAST(shows AS BIGINT) AS shows, CAST(clicks AS BIGINT) AS clicks,
       CAST(lost AS BIGINT) AS lost,
       CASE WHEN loads <> 0 THEN CAST((2 * shows * 1000 + loads) // (2 * loads) AS DOUBLE) / 10 END AS show_pct,
       CASE WHEN tl > 0 THEN CAST(sign(lost) * ((2 * abs(lost) * 1000 + tl) // (2 * tl)) AS DOUBLE) / 10 END AS loss_share_pct,
       CASE WHEN shows <> 0 THEN CAST((2 * clicks * 1000 + shows) // (2 * shows) AS DOUBLE) / 10 END AS click_pct,
       coalesce(loads > 0 AND shows * 2 < loads, false) AS low_conversion, is_total
FROM rows, t ORDER BY is_total, loads DESC, channel
