WITH h AS (
  SELECT date_trunc('hour', event_time) AS window_start, count(*) AS loads,
         count(*) FILTER (WHERE outcome = 'failed') AS load_failed
  FROM ad_decoded WHERE event_name = 'ad_load' GROUP BY 1)
SELECT CAST(window_start AS TIMESTAMP) AS window_start, CAST(window_start + INTERVAL 1 HOUR AS TIMESTAMP) AS window_end,
       CAST(loads AS BIGINT) AS loads, CAST(load_failed AS BIGINT) AS load_failed,
       CAST((2 * load_failed * 10000 + loads) // (2 * loads) AS DOUBLE) / 100 AS failure_pct
FROM h WHERE loads >= 100 AND load_failed * 100 >= loads * 50 ORDER BY window_start
