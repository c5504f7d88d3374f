WITH c AS (
  SELECT count(*) FILTER (WHERE event_name = 'ad_load') AS l,
         count(*) FILTER (WHERE event_name = 'ad_show') AS s,
         count(*) FILTER (WHERE event_name = 'ad_click') AS k
  FROM ad_events),
st AS (
  SELECT 1 AS stage_order, 'load' AS stage, l AS events, CAST(NULL AS BIGINT) AS prev FROM c
  UNION ALL SELECT 2, 'show', s, l FROM c
  UNION ALL SELECT 3, 'click', k, s FROM c)
SELECT CAST(stage_order AS INTEGER) AS stage_order, stage, CAST(events AS BIGINT) AS events,
       CASE WHEN prev <> 0 THEN CAST((2 * events * 1000 + prev) // (2 * prev) AS DOUBLE) / 10 END AS step_pct,
       CAST(prev - events AS BIGINT) AS lost,
       CASE WHEN prev <> 0 THEN CAST(sign(prev - events) * ((2 * abs(prev - events) * 1000 + prev) // (2 * prev)) AS DOUBLE) / 10 END
         AS lost_pct
FROM st ORDER BY stage_order
