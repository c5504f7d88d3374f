WITH f AS (
  SELECT user_id, device_model, os_version, CASE
      WHEN contains(data, 'Javascript') THEN 'js_engine'
      WHEN contains(data, 'Unable to resolve host') THEN 'dns'
      WHEN contains(data, 'SSL') OR contains(data, 'Connection reset') OR contains(data, 'end of stream') THEN 'ssl'
      WHEN contains(data, 'No fill') OR contains(data, 'eCPM floor') THEN 'no_fill'
      WHEN contains(data, 'Network error') THEN 'network'
      WHEN contains(data, 'Internal error') THEN 'sdk_internal'
      WHEN contains(data, 'Too many') THEN 'rate_limit'
      ELSE coalesce(error_reason, 'other') END AS reason
  FROM ad_decoded WHERE event_name = 'ad_load' AND outcome = 'failed'),
g AS (
  SELECT device_model, os_version, reason, count(*) AS failures, count(DISTINCT user_id) AS users
  FROM f GROUP BY 1, 2, 3 HAVING count(DISTINCT user_id) > 0)
SELECT device_model, os_version, reason, CAST(failures AS BIGINT) AS failures, CAST(users AS BIGINT) AS users,
       CAST((2 * failures * 10 + users) // (2 * users) AS DOUBLE) / 10 AS failures_per_user
FROM g ORDER BY users DESC, failures DESC, device_model ASC NULLS FIRST, os_version ASC NULLS FIRST,
                reason ASC NULLS FIRST
LIMIT 100
