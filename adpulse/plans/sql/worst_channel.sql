WITH g AS (
  SELECT CASE WHEN af_channel IS NULL OR af_channel = '' THEN 'Organic' ELSE af_channel END AS channel,
         count(*) FILTER (WHERE event_name = 'ad_load') AS loads,
         count(*) FILTER (WHERE event_name = 'ad_show') AS shows
  FROM ad_decoded WHERE event_name IN ('ad_load', 'ad_show', 'ad_click') GROUP BY 1),
t AS (SELECT sum(loads - shows) AS tl FROM g),
b AS (SELECT arg_max(shows, CAST(shows AS DOUBLE) / loads) AS bs, arg_max(loads, CAST(shows AS DOUBLE) / loads) AS bl
      FROM g WHERE loads > 0),
w AS (
  SELECT * FROM g
  ORDER BY CASE WHEN loads > 0 THEN CAST(shows AS DOUBLE) / loads END ASC NULLS LAST, loads DESC, channel
  LIMIT 1)
SELECT channel,
       CASE WHEN loads <> 0 THEN CAST((2 * shows * 1000 + loads) // (2 * loads) AS DOUBLE) / 10 END AS show_pct,
       CAST(loads - shows AS BIGINT) AS lost,
       CASE WHEN tl > 0 THEN CAST(sign(loads - shows) * ((2 * abs(loads - shows) * 1000 + tl) // (2 * tl)) AS DOUBLE) / 10 END
         AS loss_share_pct,
       CASE WHEN bl > 0 THEN CAST((2 * bs * 1000 + bl) // (2 * bl) AS DOUBLE) / 10 END AS best_show_pct
FROM w, t, b
