WITH c AS (
  SELECT count(*) FILTER (WHERE event_name = 'ad_load') AS loads,
         count(*) FILTER (WHERE event_name = 'ad_load' AND outcome = 'success') AS load_success,
         count(*) FILTER (WHERE event_name = 'ad_load' AND outcome = 'failed') AS load_failed,
         count(*) FILTER (WHERE event_name = 'ad_show' AND outcome = 'success') AS show_success,
         count(*) FILTER (WHERE event_name = 'ad_show' AND outcome = 'failed') AS show_failed,
         count(*) FILTER (WHERE event_name = 'ad_show') AS shows
  FROM ad_decoded),
s AS (
  SELECT 1 AS stage_order, 'loads' AS stage, loads AS events, loads FROM c
  UNION ALL SELECT 2, 'load_success', load_success, loads FROM c
  UNION ALL SELECT 3, 'load_failed', load_failed, loads FROM c
  UNION ALL SELECT 4, 'show_success', show_success, loads FROM c
  UNION ALL SELECT 5, 'show_failed', show_failed, loads FROM c
  UNION ALL SELECT 6, 'wasted', load_success - shows, loads FROM c)
SELECT CAST(stage_order AS INTEGER) AS stage_order, stage, CAST(events AS BIGINT) AS events,
       CASE WHEN loads <> 0 THEN sign(events) * ((2 * abs(events) * 10000 + loads) // (2 * loads)) / 100.0 END
         AS pct_of_loads
FROM s ORDER BY stage_order
