SELECT placement, CASE
      WHEN contains(error_reason, 'Javascript') THEN 'js_engine'
      WHEN contains(error_reason, 'Unable to resolve host') THEN 'dns'
      WHEN contains(error_reason, 'SSL') OR contains(error_reason, 'Connection reset')
           OR contains(error_reason, 'end of stream') THEN 'ssl'
      WHEN contains(error_reason, 'No fill') OR contains(error_reason, 'eCPM floor') THEN 'no_fill'
      WHEN contains(error_reason, 'Network error') THEN 'network'
      WHEN contains(error_reason, 'Internal error') THEN 'sdk_internal'
      WHEN contains(error_reason, 'Too many') THEN 'rate_limit'
      ELSE coalesce(error_reason, 'other') END AS reason,
  CAST(count(*) AS BIGINT) AS events
FROM ad_decoded WHERE event_name = 'ad_load' AND outcome = 'failed'
GROUP BY 1, 2 ORDER BY events DESC, placement ASC NULLS FIRST, reason ASC NULLS FIRST
