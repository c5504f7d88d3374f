SELECT product, daily_coin_cap, unlock_cost, ecpm_usd, episode_ad_revenue_usd,
       CASE WHEN daily_coin_cap > 0 AND unlock_cost > 0 THEN
         CAST((2 * daily_coin_cap * 10 + unlock_cost) // (2 * unlock_cost) AS DOUBLE) / 10 END AS free_episodes_per_day,
       CASE WHEN episode_ad_revenue_usd > 0 AND unlock_cost > 0 THEN
         CAST((2 * CAST(episode_ad_revenue_usd * 1000000 AS BIGINT) + unlock_cost * 10000) // (2 * unlock_cost * 10000) AS DOUBLE) / 100
       END AS episode_roas
FROM economy
