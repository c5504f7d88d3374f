WITH l AS (
  SELECT device_model, os_version, CASE WHEN wifi THEN 'wifi' ELSE 'cellular' END AS network,
         CASE WHEN carrier IS NULL OR carrier = '' THEN 'Unknown' ELSE carrier END AS carrier, app_version, sdk_version,
         coalesce(outcome = 'failed', false) AS failed, date_diff('day', CAST(event_time AS DATE), (SELECT max(CAST(event_time AS DATE)) FROM ad_events)) AS age
  FROM ad_decoded WHERE event_name = 'ad_load'),
c AS (
  SELECT 63 - grouping(device_model, os_version, network, carrier, app_version, sdk_version) AS mask,
         device_model, os_version, network, carrier, app_version, sdk_version,
         count(*) FILTER (WHERE age >= 7) AS loads_before, count(*) FILTER (WHERE age >= 7 AND failed) AS failed_before,
         count(*) FILTER (WHERE age < 7) AS loads_after, count(*) FILTER (WHERE age < 7 AND failed) AS failed_after
  FROM l WHERE age < 14 GROUP BY CUBE (device_model, os_version, network, carrier, app_version, sdk_version)),
q AS (
  SELECT * FROM c WHERE mask > 0 AND loads_before >= 50 AND loads_after >= 50
    AND 20 * (failed_after * loads_before - failed_before * loads_after) >= loads_before * loads_after)
SELECT concat_ws('+', CASE WHEN mask & 32 > 0 THEN 'device_model' END, CASE WHEN mask & 16 > 0 THEN 'os_version' END, CASE WHEN mask & 8 > 0 THEN 'network' END,
                 CASE WHEN mask & 4 > 0 THEN 'carrier' END, CASE WHEN mask & 2 > 0 THEN 'app_version' END, CASE WHEN mask & 1 > 0 THEN 'sdk_version' END) AS dimensions,
       device_model, os_version, network, carrier, app_version, sdk_version, loads_before, failed_before, loads_after, failed_after,
       failed_after - loads_after * failed_before / loads_before AS added_failures
FROM q WHERE NOT EXISTS (
  SELECT 1 FROM q AS p WHERE p.mask <> q.mask AND p.mask & q.mask = p.mask
    AND (p.mask & 32 = 0 OR p.device_model IS NOT DISTINCT FROM q.device_model) AND (p.mask & 16 = 0 OR p.os_version IS NOT DISTINCT FROM q.os_version)
    AND (p.mask & 8 = 0 OR p.network = q.network) AND (p.mask & 4 = 0 OR p.carrier = q.carrier)
    AND (p.mask & 2 = 0 OR p.app_version IS NOT DISTINCT FROM q.app_version) AND (p.mask & 1 = 0 OR p.sdk_version IS NOT DISTINCT FROM q.sdk_version))
ORDER BY added_failures DESC, dimensions, device_model NULLS FIRST, os_version NULLS FIRST, network NULLS FIRST, carrier NULLS FIRST, app_version NULLS FIRST, sdk_version NULLS FIRST
