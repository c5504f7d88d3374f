WITH span AS (SELECT min(CAST(event_time AS DATE)) AS a, max(CAST(event_time AS DATE)) AS z FROM app_events),
i AS (
  SELECT device_id, CAST(min(install_time) AS DATE) AS install_day FROM app_decoded
  WHERE device_id IS NOT NULL AND install_time IS NOT NULL GROUP BY device_id),
c AS (SELECT install_day, count(*) AS devices FROM i, span WHERE install_day BETWEEN a AND z GROUP BY install_day),
ages AS (SELECT install_day, devices, CAST(unnest(range(0, date_diff('day', install_day, z) + 1)) AS INTEGER) AS age_days FROM c, span),
e AS (
  SELECT install_day, date_diff('day', install_day, CAST(event_time AS DATE)) AS age, device_id,
         CASE WHEN event_name = 'af_ad_view' THEN coalesce(revenue_usd, 0) ELSE 0 END AS r
  FROM app_decoded JOIN i USING (device_id)),
g AS (SELECT install_day, age, count(DISTINCT device_id) AS active, sum(r) AS earned FROM e WHERE age >= 0 GROUP BY ALL),
t AS (
  SELECT ages.install_day, age_days, devices, coalesce(active, 0) AS active_devices,
         coalesce(sum(earned) OVER (PARTITION BY ages.install_day ORDER BY age_days), 0) AS total
  FROM ages LEFT JOIN g ON g.install_day = ages.install_day AND g.age = age_days)
SELECT install_day, age_days, devices, active_devices,
       CAST((20000 * active_devices + devices) // (2 * devices) AS DOUBLE) / 100 AS retention_pct,
       CAST(round(total, 4) AS DOUBLE) AS revenue,
       CAST(sign(total) * ((2 * abs(CAST(total * 10000000000 AS HUGEINT)) + 1000000 * devices) // (2000000 * devices)) AS DOUBLE) / 10000 AS revenue_per_install
FROM t ORDER BY install_day, age_days
