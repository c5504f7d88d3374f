WITH i AS (
  SELECT *, coalesce(revenue_usd, 0) AS revenue FROM app_decoded WHERE event_name = 'ad_view'),
g AS (
  SELECT event_day AS day, version AS raw_version,
         count(*) FILTER (WHERE ad_placement = 'cold_start_app_open') AS n_cold_start_app_open,
         coalesce(sum(revenue) FILTER (WHERE ad_placement = 'cold_start_app_open'), 0) AS r_cold_start_app_open,
         count(*) FILTER (WHERE ad_placement = 'hot_start_app_open') AS n_hot_start_app_open,
         coalesce(sum(revenue) FILTER (WHERE ad_placement = 'hot_start_app_open'), 0) AS r_hot_start_app_open,
         count(*) FILTER (WHERE ad_placement = 'play_interstitial') AS n_play_interstitial,
         coalesce(sum(revenue) FILTER (WHERE ad_placement = 'play_interstitial'), 0) AS r_play_interstitial,
         count(*) FILTER (WHERE ad_placement = 'home_grid') AS n_home_grid,
         coalesce(sum(revenue) FILTER (WHERE ad_placement = 'home_grid'), 0) AS r_home_grid,
         count(*) FILTER (WHERE ad_placement = 'for_you_interstitial') AS n_for_you_interstitial,
         coalesce(sum(revenue) FILTER (WHERE ad_placement = 'for_you_interstitial'), 0) AS r_for_you_interstitial,
         count(*) FILTER (WHERE ad_placement = 'search_grid') AS n_search_grid,
         coalesce(sum(revenue) FILTER (WHERE ad_placement = 'search_grid'), 0) AS r_search_grid,
         count(*) FILTER (WHERE ad_placement = 'guide_page_1') AS n_guide_page_1,
         coalesce(sum(revenue) FILTER (WHERE ad_placement = 'guide_page_1'), 0) AS r_guide_page_1,
         count(*) FILTER (WHERE ad_placement = 'guide_page_2') AS n_guide_page_2,
         coalesce(sum(revenue) FILTER (WHERE ad_placement = 'guide_page_2'), 0) AS r_guide_page_2,
         count(*) FILTER (WHERE ad_placement = 'first_language_screen') AS n_first_language_screen,
         coalesce(sum(revenue) FILTER (WHERE ad_placement = 'first_language_screen'), 0) AS r_first_language_screen,
         count(*) FILTER (WHERE ad_placement = 'for_you_native_slide_page') AS n_for_you_native_slide_page,
         coalesce(sum(revenue) FILTER (WHERE ad_placement = 'for_you_native_slide_page'), 0) AS r_for_you_native_slide_page,
         count(*) FILTER (WHERE ad_placement = 'personal_center') AS n_personal_center,
         coalesce(sum(revenue) FILTER (WHERE ad_placement = 'personal_center'), 0) AS r_personal_center,
         count(*) FILTER (WHERE ad_placement = 'favorites') AS n_favorites,
         coalesce(sum(revenue) FILTER (WHERE ad_placement = 'favorites'), 0) AS r_favorites,
         count(*) AS n_total, coalesce(sum(revenue), 0) AS r_total
  FROM i GROUP BY event_day, version)
SELECT day, raw_version, CASE WHEN raw_version IS NULL OR raw_version = '' THEN 'Unknown' ELSE raw_version END AS version,
       CAST(n_cold_start_app_open AS VARCHAR) || ' / ' || CAST(CAST(round(r_cold_start_app_open, 4) AS DECIMAL(38, 4)) AS VARCHAR) || ' / ' || CASE WHEN n_cold_start_app_open <> 0 THEN CAST(((2 * CAST(r_cold_start_app_open * 10000000000 AS HUGEINT) + 1000 * n_cold_start_app_open) // (2000 * n_cold_start_app_open)) // 10000 AS VARCHAR) || '.' || lpad(CAST(((2 * CAST(r_cold_start_app_open * 10000000000 AS HUGEINT) + 1000 * n_cold_start_app_open) // (2000 * n_cold_start_app_open)) % 10000 AS VARCHAR), 4, '0') ELSE '0.0000' END AS cold_start_app_open,
       CAST(n_hot_start_app_open AS VARCHAR) || ' / ' || CAST(CAST(round(r_hot_start_app_open, 4) AS DECIMAL(38, 4)) AS VARCHAR) || ' / ' || CASE WHEN n_hot_start_app_open <> 0 THEN CAST(((2 * CAST(r_hot_start_app_open * 10000000000 AS HUGEINT) + 1000 * n_hot_start_app_open) // (2000 * n_hot_start_app_open)) // 10000 AS VARCHAR) || '.' || lpad(CAST(((2 * CAST(r_hot_start_app_open * 10000000000 AS HUGEINT) + 1000 * n_hot_start_app_open) // (2000 * n_hot_start_app_open)) % 10000 AS VARCHAR), 4, '0') ELSE '0.0000' END AS hot_start_app_open,
       CAST(n_play_interstitial AS VARCHAR) || ' / ' || CAST(CAST(round(r_play_interstitial, 4) AS DECIMAL(38, 4)) AS VARCHAR) || ' / ' || CASE WHEN n_play_interstitial <> 0 THEN CAST(((2 * CAST(r_play_interstitial * 10000000000 AS HUGEINT) + 1000 * n_play_interstitial) // (2000 * n_play_interstitial)) // 10000 AS VARCHAR) || '.' || lpad(CAST(((2 * CAST(r_play_interstitial * 10000000000 AS HUGEINT) + 1000 * n_play_interstitial) // (2000 * n_play_interstitial)) % 10000 AS VARCHAR), 4, '0') ELSE '0.0000' END AS play_interstitial,
       CAST(n_home_grid AS VARCHAR) || ' / ' || CAST(CAST(round(r_home_grid, 4) AS DECIMAL(38, 4)) AS VARCHAR) || ' / ' || CASE WHEN n_home_grid <> 0 THEN CAST(((2 * CAST(r_home_grid * 10000000000 AS HUGEINT) + 1000 * n_home_grid) // (2000 * n_home_grid)) // 10000 AS VARCHAR) || '.' || lpad(CAST(((2 * CAST(r_home_grid * 10000000000 AS HUGEINT) + 1000 * n_home_grid) // (2000 * n_home_grid)) % 10000 AS VARCHAR), 4, '0') ELSE '0.0000' END AS home_grid,
       CAST(n_for_you_interstitial AS VARCHAR) || ' / ' || CAST(CAST(round(r_for_you_interstitial, 4) AS DECIMAL(38, 4)) AS VARCHAR) || ' / ' || CASE WHEN n_for_you_interstitial <> 0 THEN CAST(((2 * CAST(r_for_you_interstitial * 10000000000 AS HUGEINT) + 1000 * n_for_you_interstitial) // (2000 * n_for_you_interstitial)) // 10000 AS VARCHAR) || '.' || lpad(CAST(((2 * CAST(r_for_you_interstitial * 10000000000 AS HUGEINT) + 1000 * n_for_you_interstitial) // (2000 * n_for_you_interstitial)) % 10000 AS VARCHAR), 4, '0') ELSE '0.0000' END AS for_you_interstitial,
       CAST(n_search_grid AS VARCHAR) || ' / ' || CAST(CAST(round(r_search_grid, 4) AS DECIMAL(38, 4)) AS VARCHAR) || ' / ' || CASE WHEN n_search_grid <> 0 THEN CAST(((2 * CAST(r_search_grid * 10000000000 AS HUGEINT) + 1000 * n_search_grid) // (2000 * n_search_grid)) // 10000 AS VARCHAR) || '.' || lpad(CAST(((2 * CAST(r_search_grid * 10000000000 AS HUGEINT) + 1000 * n_search_grid) // (2000 * n_search_grid)) % 10000 AS VARCHAR), 4, '0') ELSE '0.0000' END AS search_grid,
       CAST(n_guide_page_1 AS VARCHAR) || ' / ' || CAST(CAST(round(r_guide_page_1, 4) AS DECIMAL(38, 4)) AS VARCHAR) || ' / ' || CASE WHEN n_guide_page_1 <> 0 THEN CAST(((2 * CAST(r_guide_page_1 * 10000000000 AS HUGEINT) + 1000 * n_guide_page_1) // (2000 * n_guide_page_1)) // 10000 AS VARCHAR) || '.' || lpad(CAST(((2 * CAST(r_guide_page_1 * 10000000000 AS HUGEINT) + 1000 * n_guide_page_1) // (2000 * n_guide_page_1)) % 10000 AS VARCHAR), 4, '0') ELSE '0.0000' END AS guide_page_1,
       CAST(n_guide_page_2 AS VARCHAR) || ' / ' || CAST(CAST(round(r_guide_page_2, 4) AS DECIMAL(38, 4)) AS VARCHAR) || ' / ' || CASE WHEN n_guide_page_2 <> 0 THEN CAST(((2 * CAST(r_guide_page_2 * 10000000000 AS HUGEINT) + 1000 * n_guide_page_2) // (2000 * n_guide_page_2)) // 10000 AS VARCHAR) || '.' || lpad(CAST(((2 * CAST(r_guide_page_2 * 10000000000 AS HUGEINT) + 1000 * n_guide_page_2) // (2000 * n_guide_page_2)) % 10000 AS VARCHAR), 4, '0') ELSE '0.0000' END AS guide_page_2,
       CAST(n_first_language_screen AS VARCHAR) || ' / ' || CAST(CAST(round(r_first_language_screen, 4) AS DECIMAL(38, 4)) AS VARCHAR) || ' / ' || CASE WHEN n_first_language_screen <> 0 THEN CAST(((2 * CAST(r_first_language_screen * 10000000000 AS HUGEINT) + 1000 * n_first_language_screen) // (2000 * n_first_language_screen)) // 10000 AS VARCHAR) || '.' || lpad(CAST(((2 * CAST(r_first_language_screen * 10000000000 AS HUGEINT) + 1000 * n_first_language_screen) // (2000 * n_first_language_screen)) % 10000 AS VARCHAR), 4, '0') ELSE '0.0000' END AS first_language_screen,
       CAST(n_for_you_native_slide_page AS VARCHAR) || ' / ' || CAST(CAST(round(r_for_you_native_slide_page, 4) AS DECIMAL(38, 4)) AS VARCHAR) || ' / ' || CASE WHEN n_for_you_native_slide_page <> 0 THEN CAST(((2 * CAST(r_for_you_native_slide_page * 10000000000 AS HUGEINT) + 1000 * n_for_you_native_slide_page) // (2000 * n_for_you_native_slide_page)) // 10000 AS VARCHAR) || '.' || lpad(CAST(((2 * CAST(r_for_you_native_slide_page * 10000000000 AS HUGEINT) + 1000 * n_for_you_native_slide_page) // (2000 * n_for_you_native_slide_page)) % 10000 AS VARCHAR), 4, '0') ELSE '0.0000' END AS for_you_native_slide_page,
       CAST(n_personal_center AS VARCHAR) || ' / ' || CAST(CAST(round(r_personal_center, 4) AS DECIMAL(38, 4)) AS VARCHAR) || ' / ' || CASE WHEN n_personal_center <> 0 THEN CAST(((2 * CAST(r_personal_center * 10000000000 AS HUGEINT) + 1000 * n_personal_center) // (2000 * n_personal_center)) // 10000 AS VARCHAR) || '.' || lpad(CAST(((2 * CAST(r_personal_center * 10000000000 AS HUGEINT) + 1000 * n_personal_center) // (2000 * n_personal_center)) % 10000 AS VARCHAR), 4, '0') ELSE '0.0000' END AS personal_center,
       CAST(n_favorites AS VARCHAR) || ' / ' || CAST(CAST(round(r_favorites, 4) AS DECIMAL(38, 4)) AS VARCHAR) || ' / ' || CASE WHEN n_favorites <> 0 THEN CAST(((2 * CAST(r_favorites * 10000000000 AS HUGEINT) + 1000 * n_favorites) // (2000 * n_favorites)) // 10000 AS VARCHAR) || '.' || lpad(CAST(((2 * CAST(r_favorites * 10000000000 AS HUGEINT) + 1000 * n_favorites) // (2000 * n_favorites)) % 10000 AS VARCHAR), 4, '0') ELSE '0.0000' END AS favorites,
       CAST(n_total AS VARCHAR) || ' / ' || CAST(CAST(round(r_total, 4) AS DECIMAL(38, 4)) AS VARCHAR) || ' / ' || CASE WHEN n_total <> 0 THEN CAST(((2 * CAST(r_total * 10000000000 AS HUGEINT) + 1000 * n_total) // (2000 * n_total)) // 10000 AS VARCHAR) || '.' || lpad(CAST(((2 * CAST(r_total * 10000000000 AS HUGEINT) + 1000 * n_total) // (2000 * n_total)) % 10000 AS VARCHAR), 4, '0') ELSE '0.0000' END AS total
FROM g ORDER BY day, version, raw_version NULLS FIRST
