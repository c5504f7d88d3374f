WITH g AS (
  SELECT CASE WHEN media_source IS NULL OR media_source = '' THEN 'Organic' ELSE media_source END AS channel,
         count(*) FILTER (WHERE event_name = 'ad_load') AS loads,
         count(*) FILTER (WHERE event_name = 'ad_show') AS shows
  FROM ad_decoded WHERE event_name IN ('ad_load', 'ad_show') GROUP BY 1)
SELECT channel, CAST(loads AS BIGINT) AS loads, CAST(shows AS BIGINT) AS shows,
       CAST(loads - shows AS BIGINT) AS not_shown,
       CASE WHEN loads <> 0 THEN sign(loads - shows) * ((2 * abs(loads - shows) * 10000 + loads) // (2 * loads)) / 100.0 END
         AS not_shown_pct
FROM g ORDER BY not_shown DESC, channel
