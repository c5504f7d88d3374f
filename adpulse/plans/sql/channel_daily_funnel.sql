WITH g AS (
  SELECT day, CASE WHEN af_channel IS NULL OR af_channel = '' THEN 'Organic' ELSE af_channel END AS channel,
         count(*) FILTER (WHERE event_name = 'ad_load') AS loads,
         count(*) FILTER (WHERE event_name = 'ad_show') AS shows,
         count(*) FILTER (WHERE event_name = 'ad_click') AS clicks
  FROM ad_decoded WHERE event_name IN ('ad_load', 'ad_show', 'ad_click') GROUP BY 1, 2)
SELECT day, channel, CAST(loads AS BIGINT) AS loads, CAST(shows AS BIGINT) AS shows, CAST(clicks AS BIGINT) AS clicks,
       CAST(loads - shows AS BIGINT) AS lost,
       CASE WHEN loads <> 0 THEN CAST((2 * shows * 1000 + loads) // (2 * loads) AS DOUBLE) / 10 END AS show_pct,
       CASE WHEN shows <> 0 THEN CAST((2 * clicks * 1000 + shows) // (2 * shows) AS DOUBLE) / 10 END AS click_pct
FROM g ORDER BY day, loads DESC, channel
