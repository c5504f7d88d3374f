WITH s AS (
  SELECT placement,
         EXISTS (SELECT 1 FROM ad_requests r WHERE r.request_id = j.request_id AND r.event_name = 'ad_reward' AND r.event_time >= j.shown_at) AS rewarded,
         EXISTS (SELECT 1 FROM ad_requests r WHERE r.request_id = j.request_id AND r.event_name = 'ad_close' AND r.event_time >= j.shown_at) AS closed
  FROM request_journeys j WHERE shown_at IS NOT NULL),
g AS (
  SELECT placement, count(*) AS shows, count(*) FILTER (WHERE rewarded) AS rewarded,
         count(*) FILTER (WHERE closed AND NOT rewarded) AS closed_early, count(*) FILTER (WHERE NOT closed AND NOT rewarded) AS open
  FROM s GROUP BY placement)
SELECT *, CAST((20000 * rewarded + shows) // (2 * shows) AS DOUBLE) / 100 AS completion_pct
FROM g ORDER BY completion_pct DESC, placement NULLS FIRST
