WITH loads AS (SELECT * FROM ad_decoded WHERE event_name = 'ad_load'),
tot AS (SELECT count(*) AS n_all, count(*) FILTER (WHERE outcome = 'failed') AS n_failed FROM loads),
r AS (
  SELECT CASE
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
      ELSE coalesce(error_reason, 'other') END AS reason, count(*) AS events
  FROM loads WHERE outcome = 'failed' GROUP BY 1)
SELECT reason, CAST(events AS BIGINT) AS events,
       ((2 * events * 10000 + n_failed) // (2 * n_failed)) / 100.0 AS pct_of_failed,
       ((2 * events * 10000 + n_all) // (2 * n_all)) / 100.0 AS pct_of_loads
FROM r, tot ORDER BY events DESC, reason
