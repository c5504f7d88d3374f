WITH loads AS (SELECT * FROM ad_decoded WHERE event_name = 'ad_load'),
long AS (
  SELECT 1 AS o, 'device_model' AS dimension, device_model AS value, outcome FROM loads
  UNION ALL SELECT 2, 'os_version', os_version, outcome FROM loads
  UNION ALL SELECT 3, 'network', CASE WHEN wifi THEN 'wifi' ELSE 'cellular' END, outcome FROM loads
  UNION ALL SELECT 4, 'carrier', CASE WHEN carrier IS NULL OR carrier = '' THEN 'Unknown' ELSE carrier END, outcome FROM loads
  UNION ALL SELECT 5, 'app_version', app_version, outcome FROM loads
  UNION ALL SELECT 6, 'sdk_version', sdk_version, outcome FROM loads),
g AS (
  SELECT o, dimension, value, count(*) AS loads,
         count(*) FILTER (WHERE outcome = 'success') AS load_success,
         count(*) FILTER (WHERE outcome = 'failed') AS load_failed
  FROM long GROUP BY o, dimension, value
  HAVING dimension NOT IN ('device_model', 'carrier') OR count(*) >= 50)
SELECT dimension, value, CAST(loads AS BIGINT) AS loads, CAST(load_success AS BIGINT) AS load_success,
       CAST(load_failed AS BIGINT) AS load_failed,
       ((2 * load_failed * 10000 + loads) // (2 * loads)) / 100.0 AS failure_pct
FROM g ORDER BY o, failure_pct DESC, value ASC NULLS FIRST
