WITH g AS (
  SELECT placement, count(*) AS requests, count(*) FILTER (WHERE outcome <> 'not_loaded') AS loaded,
         count(*) FILTER (WHERE outcome = 'shown') AS shown,
         count(*) FILTER (WHERE outcome = 'shown' AND clicked_at IS NOT NULL) AS clicked,
         median(epoch_us(shown_at) - epoch_us(loaded_at)) / 1000.0 AS median_wait_ms
  FROM request_journeys GROUP BY placement)
SELECT placement, requests, loaded, shown, clicked,
       CAST((20000 * loaded + requests) // (2 * requests) AS DOUBLE) / 100 AS load_pct,
       CASE WHEN loaded > 0 THEN CAST((20000 * shown + loaded) // (2 * loaded) AS DOUBLE) / 100 END AS show_pct,
       CASE WHEN shown > 0 THEN CAST((20000 * clicked + shown) // (2 * shown) AS DOUBLE) / 100 END AS click_pct,
       median_wait_ms
FROM g ORDER BY requests DESC, placement NULLS FIRST
