WITH shows AS (SELECT * FROM ad_decoded WHERE event_name = 'ad_show'),
tot AS (SELECT count(*) AS n_all, count(*) FILTER (WHERE outcome = 'failed') AS n_failed FROM shows),
r AS (
  SELECT CASE
      WHEN contains(error_msg, 'foreground') OR contains(error_msg, '前台') THEN 'not_foreground'
      WHEN contains(error_msg, 'Timeout') OR contains(error_msg, '超时') THEN 'show_timeout'
      WHEN contains(error_msg, 'load is failed') OR contains(error_msg, '加载失败') THEN 'load_failed'
      ELSE coalesce(error_msg, 'other') END AS reason, count(*) AS events
  FROM shows WHERE outcome = 'failed' GROUP BY 1)
SELECT reason, CAST(events AS BIGINT) AS events,
       ((2 * events * 10000 + n_failed) // (2 * n_failed)) / 100.0 AS pct_of_failed,
       ((2 * events * 10000 + n_all) // (2 * n_all)) / 100.0 AS pct_of_shows
FROM r, tot ORDER BY events DESC, reason
