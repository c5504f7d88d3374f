WITH f AS (
  SELECT user_id, device_model, os_version, app_version, carrier, country_code AS country, day,
         CASE WHEN contains(error_reason, 'Javascript') THEN 'js_engine'
              WHEN contains(error_reason, 'Unable to resolve host') THEN 'dns'
              WHEN contains(error_reason, 'No fill') OR contains(error_reason, 'eCPM floor') THEN 'no_fill'
              WHEN contains(error_reason, 'Network error') THEN 'network'
              WHEN contains(error_reason, 'SSL') OR contains(error_reason, 'Connection reset') THEN 'ssl'
              ELSE 'other' END AS label
  FROM ad_decoded WHERE event_name = 'ad_load' AND outcome = 'failed')
SELECT user_id, device_model, os_version, app_version, carrier, country,
       CAST(count(*) AS BIGINT) AS failures, CAST(count(DISTINCT day) AS BIGINT) AS failure_days,
       array_to_string(list_sort(list_distinct(list(label))), ', ') AS error_types
FROM f GROUP BY user_id, device_model, os_version, app_version, carrier, country
ORDER BY failures DESC, user_id ASC NULLS FIRST, device_model ASC NULLS FIRST, os_version ASC NULLS FIRST,
         app_version ASC NULLS FIRST, carrier ASC NULLS FIRST, country ASC NULLS FIRST
LIMIT 50
