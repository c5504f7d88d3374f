SELECT event_time, user_id, device_model, os_version, placement, error_reason,
  CASE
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
    ELSE coalesce(error_reason, 'other') END AS load_reason,
  CASE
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
    ELSE coalesce(error_reason, 'other') END AS dimension_reason,
  CASE WHEN contains(error_reason, 'Unable to resolve host') THEN 'dns'
       WHEN contains(error_reason, 'SSL') OR contains(error_reason, 'Connection reset')
            OR contains(error_reason, 'end of stream') THEN 'ssl'
       WHEN contains(error_reason, 'Network error') THEN 'network' END AS connectivity_type,
  CASE WHEN contains(error_reason, 'Javascript') THEN 'js_engine'
       WHEN contains(error_reason, 'Unable to resolve host') THEN 'dns'
       WHEN contains(error_reason, 'No fill') OR contains(error_reason, 'eCPM floor') THEN 'no_fill'
       WHEN contains(error_reason, 'Network error') THEN 'network'
       WHEN contains(error_reason, 'SSL') OR contains(error_reason, 'Connection reset') THEN 'ssl'
       ELSE 'other' END AS user_type,
  CASE
    WHEN contains(error_reason, 'Javascript') THEN 'js_engine'
    WHEN contains(error_reason, 'Unable to resolve host') THEN 'dns'
    WHEN contains(error_reason, 'SSL') OR contains(error_reason, 'Connection reset')
         OR contains(error_reason, 'end of stream') THEN 'ssl'
    WHEN contains(error_reason, 'No fill') OR contains(error_reason, 'eCPM floor') THEN 'no_fill'
    WHEN contains(error_reason, 'Network error') THEN 'network'
    WHEN contains(error_reason, 'Internal error') THEN 'sdk_internal'
    WHEN contains(error_reason, 'Too many') THEN 'rate_limit'
    ELSE coalesce(error_reason, 'other') END AS placement_reason,
  CASE
    WHEN contains(data, 'Javascript') THEN 'js_engine'
    WHEN contains(data, 'Unable to resolve host') THEN 'dns'
    WHEN contains(data, 'SSL') OR contains(data, 'Connection reset') OR contains(data, 'end of stream') THEN 'ssl'
    WHEN contains(data, 'No fill') OR contains(data, 'eCPM floor') THEN 'no_fill'
    WHEN contains(data, 'Network error') THEN 'network'
    WHEN contains(data, 'Internal error') THEN 'sdk_internal'
    WHEN contains(data, 'Too many') THEN 'rate_limit'
    ELSE coalesce(error_reason, 'other') END AS envelope_reason,
  CASE WHEN (contains(data, 'Javascript') OR contains(data, 'Unable to resolve host') OR contains(data, 'SSL')
             OR contains(data, 'Connection reset'))
            AND NOT contains(data, 'No fill') AND NOT contains(data, 'eCPM floor') THEN
       CASE WHEN contains(data, 'Javascript') THEN 'js_engine'
            WHEN contains(data, 'Unable to resolve host') THEN 'dns'
            ELSE 'ssl' END END AS blocklist_type
FROM ad_decoded WHERE event_name = 'ad_load' AND outcome = 'failed'
