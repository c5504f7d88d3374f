WITH f AS (
  SELECT device_model, os_version, CASE
      WHEN contains(error_reason, 'Javascript') THEN 'js_engine'
      WHEN contains(error_reason, 'Unable to resolve host') THEN 'dns'
      WHEN contains(error_reason, 'SSL') OR contains(error_reason, 'Connection reset')
           OR contains(error_reason, 'end of stream') THEN 'ssl'
      WHEN contains(error_reason, 'No fill') OR contains(error_reason, 'eCPM floor') THEN 'no_fill'
      WHEN contains(error_reason, 'Network error') THEN 'network'
      WHEN contains(error_reason, 'Internal error') THEN 'sdk_internal'
      WHEN contains(error_reason, 'native ad response') THEN 'native_response'
      WHEN contains(error_reason, 'Too many') THEN 'rate_limit'
      WHEN contains(error_reason, 'HTTP response code') THEN 'http'
      ELSE coalesce(error_reason, 'other') END AS reason
  FROM ad_decoded WHERE event_name = 'ad_load' AND outcome = 'failed'),
g AS (
  SELECT 1 AS o, 'device_model' AS dimension, device_model AS value, reason, count(*) AS events
  FROM f GROUP BY device_model, reason HAVING count(*) >= 10
  UNION ALL
  SELECT 2, 'os_version', os_version, reason, count(*) FROM f GROUP BY os_version, reason)
SELECT dimension, value, reason, CAST(events AS BIGINT) AS events
FROM g ORDER BY o, events DESC, value ASC NULLS FIRST, reason ASC NULLS FIRST
