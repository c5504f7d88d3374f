WITH f AS (
  SELECT user_id, device_model, os_version, CASE
      WHEN contains(data, 'Javascript') THEN 'js_engine'
      WHEN contains(data, 'Unable to resolve host') THEN 'dns'
      WHEN contains(data, 'SSL') OR contains(data, 'Connection reset') THEN 'ssl' END AS label
  FROM ad_decoded WHERE event_name = 'ad_load' AND outcome = 'failed'
    AND (contains(data, 'Javascript') OR contains(data, 'Unable to resolve host') OR contains(data, 'SSL')
         OR contains(data, 'Connection reset'))
    AND NOT contains(data, 'No fill') AND NOT contains(data, 'eCPM floor'))
SELECT device_model, os_version, CAST(count(*) AS BIGINT) AS failures,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       array_to_string(list_sort(list_distinct(list(label))), ', ') AS error_types
FROM f GROUP BY 1, 2
ORDER BY failures DESC, device_model ASC NULLS FIRST, os_version ASC NULLS FIRST
LIMIT 50
