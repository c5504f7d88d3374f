WITH span AS (SELECT min(event_day) AS a, max(event_day) AS z FROM app_decoded),
i AS (SELECT device_id, CAST(min(install_time) AS DATE) AS d FROM app_decoded WHERE device_id IS NOT NULL GROUP BY device_id),
l AS (
  SELECT device_id, max(date_diff('day', d, event_day)) AS age, date_diff('day', max(event_day), any_value(z)) > 14 AS quiet
  FROM app_decoded JOIN i USING (device_id), span WHERE d >= a AND event_day >= d GROUP BY device_id),
t AS (SELECT CAST(unnest(range(0, (SELECT max(age) FROM l) + 1)) AS INTEGER) AS age_days),
g AS (
  SELECT age_days, (SELECT count(*) FROM l WHERE age >= age_days) AS at_risk,
         (SELECT count(*) FROM l WHERE age = age_days AND quiet) AS churned, (SELECT count(*) FROM l WHERE age = age_days AND NOT quiet) AS censored
  FROM t)
SELECT age_days, at_risk, churned, censored, product(1 - churned / at_risk) OVER (ORDER BY age_days) AS survival FROM g ORDER BY age_days
