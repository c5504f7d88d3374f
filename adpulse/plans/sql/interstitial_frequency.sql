WITH i AS (SELECT * FROM app_decoded WHERE event_name = 'ad_view'),
m AS (SELECT DISTINCT device_id FROM app_decoded
      WHERE event_name = 'o_config' AND guide_screen_1 = 'true' AND event_time >= TIMESTAMP '2026-07-25' AND device_id IS NOT NULL),
per AS (SELECT device_id, count(*) FILTER (WHERE ad_placement = 'play_interstitial') AS n FROM i GROUP BY device_id),
c AS (
  SELECT CASE WHEN m.device_id IS NOT NULL THEN 'guide' ELSE 'no_guide' END AS cohort, n,
         CASE WHEN n = 0 THEN '0' WHEN n <= 3 THEN '1-3' WHEN n <= 6 THEN '4-6' WHEN n <= 10 THEN '7-10' ELSE '11+' END AS bucket,
         CASE WHEN n = 0 THEN 1 WHEN n <= 3 THEN 2 WHEN n <= 6 THEN 3 WHEN n <= 10 THEN 4 ELSE 5 END AS bucket_order
  FROM per LEFT JOIN m ON per.device_id = m.device_id),
g AS (SELECT cohort, bucket, bucket_order, count(*) AS users, sum(n) AS s FROM c GROUP BY ALL)
SELECT cohort, bucket, CAST(bucket_order AS INTEGER) AS bucket_order, CAST(users AS BIGINT) AS users,
       CAST((2 * s * 100 + users) // (2 * users) AS DOUBLE) / 100 AS avg_impressions
FROM g ORDER BY cohort, bucket_order
