-- Decoded app analytics log: envelope fields by name, revenue as decimal when it
-- is a number or numeric text, payload fields from a string or object event_value.
app_decoded AS (
  SELECT event_name, event_time, install_time, create_time, user_id, version, data,
    CASE WHEN valid THEN json_extract_string(data, '$.device_id') END AS device_id,
    CASE WHEN valid THEN json_extract_string(data, '$.country_code') END AS country_code,
    CASE WHEN valid THEN json_extract_string(data, '$.media_source') END AS media_source,
    CASE WHEN valid THEN TRY_CAST(json_extract_string(data, '$.event_revenue_usd') AS DECIMAL(20, 10)) END
      AS revenue_usd,
    CASE WHEN payload_ok THEN json_extract_string(payload_text, '$.ad_placement') END AS ad_placement,
    CASE WHEN payload_ok THEN json_extract_string(payload_text, '$.guide_screen_1') END AS guide_screen_1,
    CASE WHEN payload_ok THEN json_extract_string(payload_text, '$.user_id') END AS payload_user_id,
    CASE WHEN payload_ok THEN json_extract_string(payload_text, '$.from_language') END AS from_language,
    CASE WHEN payload_ok THEN json_extract_string(payload_text, '$.to_language') END AS to_language,
    CAST(event_time AS DATE) AS event_day, valid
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
        SELECT *, CASE WHEN data IS NULL THEN false
                       WHEN json_valid(data) THEN json_type(data) = 'OBJECT'
                       ELSE false END AS valid
        FROM app_events))))
