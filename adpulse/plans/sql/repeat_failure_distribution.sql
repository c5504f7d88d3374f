WITH per AS (
  SELECT user_id, count(*) AS n FROM ad_decoded
  WHERE event_name = 'ad_load' AND outcome = 'failed' GROUP BY user_id),
b AS (
  SELECT CASE WHEN n = 1 THEN '1' WHEN n <= 5 THEN '2-5' WHEN n <= 10 THEN '6-10'
              WHEN n <= 20 THEN '11-20' WHEN n <= 50 THEN '21-50' ELSE '51+' END AS bucket,
         CASE WHEN n = 1 THEN 1 WHEN n <= 5 THEN 2 WHEN n <= 10 THEN 3
              WHEN n <= 20 THEN 4 WHEN n <= 50 THEN 5 ELSE 6 END AS bucket_order, n
  FROM per),
g AS (SELECT bucket, bucket_order, count(*) AS users, sum(n) AS failures FROM b GROUP BY bucket, bucket_order),
t AS (SELECT sum(failures) AS total FROM g)
SELECT bucket, CAST(bucket_order AS INTEGER) AS bucket_order, CAST(users AS BIGINT) AS users,
       CAST(failures AS BIGINT) AS failures,
       CAST(((2 * failures * 10000 + total) // (2 * total)) AS DOUBLE) / 100 AS pct_of_failed
FROM g, t ORDER BY bucket_order
