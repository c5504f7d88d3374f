SELECT device_model, os_version, app_version, CAST(count(*) AS BIGINT) AS failures
FROM ad_decoded
WHERE event_name = 'ad_load' AND outcome = 'failed' AND contains(error_reason, 'Javascript')
GROUP BY device_model, os_version, app_version
ORDER BY failures DESC, device_model ASC NULLS FIRST, os_version ASC NULLS FIRST, app_version ASC NULLS FIRST
LIMIT 30
