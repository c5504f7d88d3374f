SELECT CAST(create_time AS DATE) AS day, CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
       CAST(count(DISTINCT CASE WHEN event_name = 'lf_register' THEN user_id END) AS BIGINT) AS registrations,
       CAST(count(*) FILTER (WHERE event_name = 'af_ad_view') AS BIGINT) AS impressions
FROM app_decoded WHERE create_time IS NOT NULL GROUP BY 1 ORDER BY 1
