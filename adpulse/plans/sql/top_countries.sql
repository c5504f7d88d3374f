WITH g AS (
  SELECT coalesce(country_code, 'Unknown') AS country,
         round(coalesce(sum(round(revenue_usd, 6)), 0), 4) AS revenue
  FROM app_decoded WHERE event_name = 'af_ad_view' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, country) AS INTEGER) AS rank, country,
       CAST(revenue AS DOUBLE) AS revenue
FROM g WHERE revenue > 0 ORDER BY rank LIMIT 3
