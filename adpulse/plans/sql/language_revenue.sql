WITH s AS (
  SELECT device_id, event_time AS since, max(struct_pack(known := to_language IS NOT NULL, name := coalesce(to_language, ''))) AS switch
  FROM app_decoded WHERE event_name = 'o_language_switch' AND device_id IS NOT NULL GROUP BY ALL),
i AS (SELECT device_id, event_time, coalesce(revenue_usd, 0) AS revenue FROM app_decoded WHERE event_name = 'ad_view'),
l AS (
  SELECT i.device_id, revenue, CASE WHEN switch.known THEN switch.name END AS language
  FROM i ASOF LEFT JOIN s ON i.device_id = s.device_id AND i.event_time >= s.since)
SELECT language, count(*) AS impressions, count(DISTINCT device_id) AS devices, CAST(sum(revenue) AS DOUBLE) AS revenue,
       CAST(sum(revenue) AS DOUBLE) * 1000 / count(*) AS ecpm
FROM l GROUP BY language ORDER BY revenue DESC, language NULLS FIRST
