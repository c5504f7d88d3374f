SELECT event_name, event_time, day, user_id, country_code, media_source, af_channel, device_model, os_version, app_version, sdk_version, wifi, carrier, payload_text, result, placement, error_reason, error_msg, outcome, valid, data
FROM ad_decoded
