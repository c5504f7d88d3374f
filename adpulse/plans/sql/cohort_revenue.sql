WITH i AS (
  SELECT *, coalesce(revenue_usd, 0) AS revenue FROM app_decoded WHERE event_name = 'ad_view'),
m AS (SELECT DISTINCT device_id FROM app_decoded
      WHERE event_name = 'o_config' AND guide_screen_1 = 'true' AND event_time >= TIMESTAMP '2026-07-25' AND device_id IS NOT NULL),
per AS (
  SELECT device_id, sum(revenue) AS revenue,
         coalesce(sum(revenue) FILTER (WHERE ad_placement = 'cold_start_app_open'), 0) AS rev_cold_start_app_open,
         coalesce(sum(revenue) FILTER (WHERE ad_placement = 'hot_start_app_open'), 0) AS rev_hot_start_app_open,
         coalesce(sum(revenue) FILTER (WHERE ad_placement = 'play_interstitial'), 0) AS rev_play_interstitial,
         coalesce(sum(revenue) FILTER (WHERE ad_placement = 'home_grid'), 0) AS rev_home_grid,
         coalesce(sum(revenue) FILTER (WHERE ad_placement = 'for_you_interstitial'), 0) AS rev_for_you_interstitial,
         coalesce(sum(revenue) FILTER (WHERE ad_placement = 'search_grid'), 0) AS rev_search_grid,
         coalesce(sum(revenue) FILTER (WHERE ad_placement = 'guide_page_1'), 0) AS rev_guide_page_1,
         coalesce(sum(revenue) FILTER (WHERE ad_placement = 'guide_page_2'), 0) AS rev_guide_page_2,
         coalesce(sum(revenue) FILTER (WHERE ad_placement = 'first_language_screen'), 0) AS rev_first_language_screen,
         coalesce(sum(revenue) FILTER (WHERE ad_placement = 'for_you_native_slide_page'), 0) AS rev_for_you_native_slide_page,
         coalesce(sum(revenue) FILTER (WHERE ad_placement = 'personal_center'), 0) AS rev_personal_center,
         coalesce(sum(revenue) FILTER (WHERE ad_placement = 'favorites'), 0) AS rev_favorites
  FROM i GROUP BY device_id),
c AS (
  SELECT CASE WHEN m.device_id IS NOT NULL THEN 'guide' ELSE 'no_guide' END AS cohort, per.*
  FROM per LEFT JOIN m ON per.device_id = m.device_id),
g AS (SELECT cohort, count(device_id) AS users, sum(revenue) AS revenue, sum(rev_cold_start_app_open) AS rev_cold_start_app_open, sum(rev_hot_start_app_open) AS rev_hot_start_app_open, sum(rev_play_interstitial) AS rev_play_interstitial, sum(rev_home_grid) AS rev_home_grid, sum(rev_for_you_interstitial) AS rev_for_you_interstitial, sum(rev_search_grid) AS rev_search_grid, sum(rev_guide_page_1) AS rev_guide_page_1, sum(rev_guide_page_2) AS rev_guide_page_2, sum(rev_first_language_screen) AS rev_first_language_screen, sum(rev_for_you_native_slide_page) AS rev_for_you_native_slide_page, sum(rev_personal_center) AS rev_personal_center, sum(rev_favorites) AS rev_favorites FROM c GROUP BY cohort)
SELECT cohort, CAST(users AS BIGINT) AS users, CAST(round(revenue, 4) AS DOUBLE) AS revenue,
       CASE WHEN users > 0 THEN
         CAST(sign(revenue) * ((2 * abs(CAST(revenue * 10000000000 AS HUGEINT)) + 1000000 * users) // (2000000 * users)) AS DOUBLE) / 10000
       END AS revenue_per_user,
       CAST(round(rev_cold_start_app_open, 4) AS DOUBLE) AS rev_cold_start_app_open,
       CAST(round(rev_hot_start_app_open, 4) AS DOUBLE) AS rev_hot_start_app_open,
       CAST(round(rev_play_interstitial, 4) AS DOUBLE) AS rev_play_interstitial,
       CAST(round(rev_home_grid, 4) AS DOUBLE) AS rev_home_grid,
       CAST(round(rev_for_you_interstitial, 4) AS DOUBLE) AS rev_for_you_interstitial,
       CAST(round(rev_search_grid, 4) AS DOUBLE) AS rev_search_grid,
       CAST(round(rev_guide_page_1, 4) AS DOUBLE) AS rev_guide_page_1,
       CAST(round(rev_guide_page_2, 4) AS DOUBLE) AS rev_guide_page_2,
       CAST(round(rev_first_language_screen, 4) AS DOUBLE) AS rev_first_language_screen,
       CAST(round(rev_for_you_native_slide_page, 4) AS DOUBLE) AS rev_for_you_native_slide_page,
       CAST(round(rev_personal_center, 4) AS DOUBLE) AS rev_personal_center,
       CAST(round(rev_favorites, 4) AS DOUBLE) AS rev_favorites
FROM g ORDER BY cohort
