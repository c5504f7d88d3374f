WITH l AS (
  SELECT sdk_version, placement, CASE WHEN wifi THEN 'wifi' ELSE 'cellular' END AS network,
         CASE WHEN json_valid(payload_text) AND json_type(payload_text, '$.latency_ms') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract_string(payload_text, '$.latency_ms') AS BIGINT) END AS ms
  FROM ad_decoded WHERE event_name = 'ad_load' AND regexp_full_match(sdk_version, '(0|[1-9]\d{0,3})(\.(0|[1-9]\d{0,3})){2}')),
v AS (
  SELECT sdk_version AS new_version, lag(sdk_version) OVER (ORDER BY CAST(string_split(sdk_version, '.') AS INTEGER[])) AS old_version
  FROM (SELECT DISTINCT sdk_version FROM l WHERE ms IS NOT NULL)),
r AS (
  SELECT new_version, old_version, placement, network, ms, sdk_version = new_version AS is_new
  FROM v JOIN l ON l.sdk_version IN (new_version, old_version) WHERE old_version IS NOT NULL AND ms IS NOT NULL),
k AS (
  SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY new_version, placement, network, ms) - 1) / 2 AS place,
         count(*) OVER (PARTITION BY new_version, placement, network, ms) AS t
  FROM r WINDOW w AS (PARTITION BY new_version, placement, network ORDER BY ms)),
s AS (
  SELECT new_version, old_version, placement, network, count(*) FILTER (WHERE is_new) AS m, count(*) FILTER (WHERE NOT is_new) AS n,
         sum(place) FILTER (WHERE is_new) AS ranks, sum(CAST(t AS DOUBLE) * t - 1) AS ties
  FROM k GROUP BY ALL),
u AS (SELECT *, m + n AS b, ranks - m * (m + 1) / 2 AS u, m > 0 AND n > 0 AS met FROM s),
z AS (
  SELECT new_version, old_version, CAST(coalesce(sum(m) FILTER (WHERE met), 0) AS BIGINT) AS new_loads, CAST(coalesce(sum(n) FILTER (WHERE met), 0) AS BIGINT) AS old_loads,
         100 * sum(u / (b + 1)) FILTER (WHERE met) / sum(m * n / (b + 1)) FILTER (WHERE met) AS slower_pct,
         sum((u - m * n / 2) / (b + 1)) FILTER (WHERE met)
           / nullif(sqrt(sum(m * n / 12 * (b + 1 - ties / (b * (b - 1))) / (b + 1) / (b + 1)) FILTER (WHERE met)), 0) AS z
  FROM u GROUP BY ALL)
SELECT *, z >= 1.645 AS slower FROM z ORDER BY CAST(string_split(new_version, '.') AS INTEGER[])
