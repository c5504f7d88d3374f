WITH f AS (
  SELECT user_id,
    coalesce(CASE placement
      WHEN 'cold_start_app_open' THEN '冷启动' WHEN 'hot_start_app_open' THEN '热加载'
      WHEN 'play_interstitial' THEN '播放插屏' WHEN 'home_grid' THEN '首页列表'
      WHEN 'for_you_interstitial' THEN '推荐页插屏' WHEN 'search_grid' THEN '搜索页'
      WHEN 'guide_page_1' THEN '引导页 - 1' WHEN 'guide_page_2' THEN '引导页 - 2'
      WHEN 'first_language_screen' THEN '引导页 - 语言' WHEN 'for_you_native_slide_page' THEN '推荐原生滑动'
      WHEN 'personal_center' THEN '个人中心' WHEN 'favorites' THEN '收藏页'
      ELSE placement END, '未知') AS placement_label,
    CASE
      WHEN contains(data, 'Javascript') THEN 'js_engine'
      WHEN contains(data, 'Unable to resolve host') THEN 'dns'
      WHEN contains(data, 'SSL') OR contains(data, 'Connection reset') OR contains(data, 'end of stream') THEN 'ssl'
      WHEN contains(data, 'No fill') OR contains(data, 'eCPM floor') THEN 'no_fill'
      WHEN contains(data, 'Network error') THEN 'network'
      WHEN contains(data, 'Internal error') THEN 'sdk_internal'
      WHEN contains(data, 'Too many') THEN 'rate_limit'
      ELSE coalesce(error_reason, 'other') END AS reason
  FROM ad_decoded WHERE event_name = 'ad_load' AND outcome = 'failed')
SELECT placement_label, reason, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM f GROUP BY 1, 2 ORDER BY users DESC, placement_label ASC NULLS FIRST, reason ASC NULLS FIRST
