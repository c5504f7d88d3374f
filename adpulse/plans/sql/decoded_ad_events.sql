-- Decoded ad SDK log, the same rules as the Spark decoder: envelope fields by name,
-- wifi only for JSON booleans, payload text for string or object event_value.
ad_decoded AS (
  SELECT event_name, event_time, CAST(event_time AS DATE) AS day, data, valid,
    CASE WHEN valid THEN json_extract_string(data, '$.user_id') END AS user_id,
    CASE WHEN valid THEN json_extract_string(data, '$.country_code') END AS country_code,
    CASE WHEN valid THEN json_extract_string(data, '$.media_source') END AS media_source,
    CASE WHEN valid THEN json_extract_string(data, '$.af_channel') END AS af_channel,
    CASE WHEN valid THEN json_extract_string(data, '$.device_model') END AS device_model,
    CASE WHEN valid THEN json_extract_string(data, '$.os_version') END AS os_version,
    CASE WHEN valid THEN json_extract_string(data, '$.app_version') END AS app_version,
    CASE WHEN valid THEN json_extract_string(data, '$.sdk_version') END AS sdk_version,
    CASE WHEN valid AND json_type(data, '$.wifi') = 'BOOLEAN'
         THEN CAST(json_extract(data, '$.wifi') AS BOOLEAN) END AS wifi,
    CASE WHEN valid THEN json_extract_string(data, '$.carrier') END AS carrier,
    payload_text,
    CASE WHEN payload_ok THEN json_extract_string(payload_text, '$.result') END AS result,
    CASE WHEN payload_ok THEN json_extract_string(payload_text, '$.placement') END AS placement,
    CASE WHEN payload_ok THEN json_extract_string(payload_text, '$.error_reason') END AS error_reason,
    CASE WHEN payload_ok THEN json_extract_string(payload_text, '$.error_msg') END AS error_msg,
    CASE WHEN contains(payload_text, '"result":"success"') THEN 'success'
         WHEN payload_text IS NOT NULL THEN 'failed' END AS outcome,
    (payload_text IS NOT NULL AND NOT payload_ok) AS payload_malformed
  FROM (
    SELECT *, CASE WHEN payload_text IS NULL THEN false
                   WHEN json_valid(payload_text) THEN json_type(payload_text) = 'OBJECT'
                   ELSE false END AS payload_ok
    FROM (
      SELECT *, CASE WHEN valid THEN
                  CASE json_type(data, '$.event_value')
                    WHEN 'VARCHAR' THEN json_extract_string(data, '$.event_value')
                    WHEN 'OBJECT' THEN CAST(json_extract(data, '$.event_value') AS VARCHAR) END
                END AS payload_text
      FROM (
        SELECT event_name, event_time, data,
               CASE WHEN data IS NULL THEN false
                    WHEN json_valid(data) THEN json_type(data) = 'OBJECT'
                    ELSE false END AS valid
        FROM ad_events))))
