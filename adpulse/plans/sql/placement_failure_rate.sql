WITH g AS (
  SELECT placement, count(*) AS loads,
         count(*) FILTER (WHERE outcome = 'success') AS load_success,
         count(*) FILTER (WHERE outcome = 'failed') AS load_failed
  FROM ad_decoded WHERE event_name = 'ad_load' GROUP BY placement)
SELECT placement, CAST(loads AS BIGINT) AS loads, CAST(load_success AS BIGINT) AS load_success,
       CAST(load_failed AS BIGINT) AS load_failed,
       ((2 * load_failed * 10000 + loads) // (2 * loads)) / 100.0 AS failure_pct
FROM g ORDER BY failure_pct DESC, placement ASC NULLS FIRST
