WITH per AS (SELECT user_id, count(DISTINCT day) AS d FROM ad_decoded GROUP BY user_id),
g AS (SELECT d AS active_days, count(*) AS users FROM per GROUP BY d),
t AS (SELECT sum(users) AS total FROM g)
SELECT CAST(active_days AS BIGINT) AS active_days,
       CASE WHEN active_days >= 15 THEN '15+' ELSE CAST(active_days AS VARCHAR) END AS days_label,
       CAST(users AS BIGINT) AS users,
       CAST(((2 * users * 10000 + total) // (2 * total)) AS DOUBLE) / 100 AS pct_of_users
FROM g, t ORDER BY active_days
