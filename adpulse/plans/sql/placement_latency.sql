WITH l AS (
  SELECT placement, sdk_version,
         CASE WHEN json_valid(payload_text) AND json_type(payload_text, '$.latency_ms') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract_string(payload_text, '$.latency_ms') AS BIGINT) END AS ms
  FROM ad_decoded WHERE event_name = 'ad_load')
SELECT placement, sdk_version, count(*) AS loads, count(ms) AS measured, quantile_disc(ms, 0.5) AS p50_ms,
       quantile_disc(ms, 0.9) AS p90_ms, quantile_disc(ms, 0.99) AS p99_ms, max(ms) AS max_ms
FROM l GROUP BY placement, sdk_version ORDER BY placement NULLS FIRST, sdk_version NULLS FIRST
