WITH i AS (SELECT * FROM app_decoded WHERE event_name = 'ad_view'),
m AS (SELECT DISTINCT device_id FROM app_decoded
      WHERE event_name = 'o_config' AND guide_screen_1 = 'true' AND event_time >= TIMESTAMP '2026-07-25' AND device_id IS NOT NULL),
per AS (SELECT device_id, count(*) AS n FROM i GROUP BY device_id),
c AS (
  SELECT CASE WHEN m.device_id IS NOT NULL THEN 'guide' ELSE 'no_guide' END AS cohort, per.device_id, n
  FROM per LEFT JOIN m ON per.device_id = m.device_id),
g AS (SELECT cohort, count(device_id) AS users, sum(n) AS impressions FROM c GROUP BY cohort)
SELECT cohort, CAST(users AS BIGINT) AS users, CAST(impressions AS BIGINT) AS impressions,
       CASE WHEN users > 0 THEN CAST((2 * impressions * 100 + users) // (2 * users) AS DOUBLE) / 100 END AS per_user
FROM g ORDER BY cohort
