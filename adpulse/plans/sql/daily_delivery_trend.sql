WITH g AS (
  SELECT day,
         count(*) FILTER (WHERE event_name = 'ad_load') AS loads,
         count(*) FILTER (WHERE event_name = 'ad_load' AND outcome = 'success') AS load_success,
         count(*) FILTER (WHERE event_name = 'ad_load' AND outcome = 'failed') AS load_failed,
         count(*) FILTER (WHERE event_name = 'ad_show') AS shows
  FROM ad_decoded WHERE event_name IN ('ad_load', 'ad_show') GROUP BY day)
SELECT day, CAST(loads AS BIGINT) AS loads, CAST(load_success AS BIGINT) AS load_success,
       CAST(load_failed AS BIGINT) AS load_failed,
       CASE WHEN loads <> 0 THEN ((2 * load_failed * 10000 + loads) // (2 * loads)) / 100.0 END AS failure_pct,
       CAST(shows AS BIGINT) AS shows, CAST(loads - shows AS BIGINT) AS gap,
       CASE WHEN loads <> 0 THEN sign(loads - shows) * ((2 * abs(loads - shows) * 10000 + loads) // (2 * loads)) / 100.0 END
         AS gap_pct
FROM g ORDER BY day
