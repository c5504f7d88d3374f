WITH f AS (
  SELECT carrier, CASE WHEN wifi THEN 'wifi' ELSE 'cellular' END AS network, country_code AS country,
         CASE WHEN contains(error_reason, 'Unable to resolve host') THEN 'dns'
              WHEN contains(error_reason, 'SSL') OR contains(error_reason, 'Connection reset')
                   OR contains(error_reason, 'end of stream') THEN 'ssl'
              WHEN contains(error_reason, 'Network error') THEN 'network' END AS error_type
  FROM ad_decoded WHERE event_name = 'ad_load' AND outcome = 'failed')
SELECT carrier, network, country, error_type, CAST(count(*) AS BIGINT) AS events
FROM f WHERE error_type IS NOT NULL
GROUP BY carrier, network, country, error_type
ORDER BY events DESC, carrier ASC NULLS FIRST, network ASC NULLS FIRST, country ASC NULLS FIRST,
         error_type ASC NULLS FIRST
LIMIT 30
