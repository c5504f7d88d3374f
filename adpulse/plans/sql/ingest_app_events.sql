SELECT event_name, event_time, install_time, create_time, user_id, version, data, device_id, country_code, media_source, revenue_usd, ad_placement, guide_screen_1, payload_user_id, from_language, to_language, event_day, valid
FROM app_decoded
