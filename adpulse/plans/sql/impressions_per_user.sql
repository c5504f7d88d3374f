WITH g AS (
  SELECT count(DISTINCT device_id) AS users, count(*) AS impressions,
         count(*) FILTER (WHERE ad_placement = 'cold_start_app_open') AS n_cold_start_app_open,
         count(*) FILTER (WHERE ad_placement = 'hot_start_app_open') AS n_hot_start_app_open,
         count(*) FILTER (WHERE ad_placement = 'play_interstitial') AS n_play_interstitial,
         count(*) FILTER (WHERE ad_placement = 'home_grid') AS n_home_grid,
         count(*) FILTER (WHERE ad_placement = 'for_you_interstitial') AS n_for_you_interstitial,
         count(*) FILTER (WHERE ad_placement = 'search_grid') AS n_search_grid,
         count(*) FILTER (WHERE ad_placement = 'guide_page_1') AS n_guide_page_1,
         count(*) FILTER (WHERE ad_placement = 'guide_page_2') AS n_guide_page_2,
         count(*) FILTER (WHERE ad_placement = 'first_language_screen') AS n_first_language_screen,
         count(*) FILTER (WHERE ad_placement = 'for_you_native_slide_page') AS n_for_you_native_slide_page,
         count(*) FILTER (WHERE ad_placement = 'personal_center') AS n_personal_center,
         count(*) FILTER (WHERE ad_placement = 'favorites') AS n_favorites
  FROM app_decoded WHERE event_name = 'ad_view')
SELECT CAST(users AS BIGINT) AS users, CAST(impressions AS BIGINT) AS impressions,
       CASE WHEN users > 0 THEN CAST((2 * impressions * 100 + users) // (2 * users) AS DOUBLE) / 100 END AS per_user,
       CASE WHEN users > 0 THEN CAST((2 * n_cold_start_app_open * 100 + users) // (2 * users) AS DOUBLE) / 100 END AS per_cold_start_app_open,
       CASE WHEN users > 0 THEN CAST((2 * n_hot_start_app_open * 100 + users) // (2 * users) AS DOUBLE) / 100 END AS per_hot_start_app_open,
       CASE WHEN users > 0 THEN CAST((2 * n_play_interstitial * 100 + users) // (2 * users) AS DOUBLE) / 100 END AS per_play_interstitial,
       CASE WHEN users > 0 THEN CAST((2 * n_home_grid * 100 + users) // (2 * users) AS DOUBLE) / 100 END AS per_home_grid,
       CASE WHEN users > 0 THEN CAST((2 * n_for_you_interstitial * 100 + users) // (2 * users) AS DOUBLE) / 100 END AS per_for_you_interstitial,
       CASE WHEN users > 0 THEN CAST((2 * n_search_grid * 100 + users) // (2 * users) AS DOUBLE) / 100 END AS per_search_grid,
       CASE WHEN users > 0 THEN CAST((2 * n_guide_page_1 * 100 + users) // (2 * users) AS DOUBLE) / 100 END AS per_guide_page_1,
       CASE WHEN users > 0 THEN CAST((2 * n_guide_page_2 * 100 + users) // (2 * users) AS DOUBLE) / 100 END AS per_guide_page_2,
       CASE WHEN users > 0 THEN CAST((2 * n_first_language_screen * 100 + users) // (2 * users) AS DOUBLE) / 100 END AS per_first_language_screen,
       CASE WHEN users > 0 THEN CAST((2 * n_for_you_native_slide_page * 100 + users) // (2 * users) AS DOUBLE) / 100 END AS per_for_you_native_slide_page,
       CASE WHEN users > 0 THEN CAST((2 * n_personal_center * 100 + users) // (2 * users) AS DOUBLE) / 100 END AS per_personal_center,
       CASE WHEN users > 0 THEN CAST((2 * n_favorites * 100 + users) // (2 * users) AS DOUBLE) / 100 END AS per_favorites
FROM g
