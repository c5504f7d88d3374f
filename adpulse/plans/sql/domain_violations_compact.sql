SELECT 'products' AS sheet, product, CAST(NULL AS VARCHAR) AS task_name, 'mode' AS "column", mode AS value
FROM products WHERE mode IS NOT NULL AND mode <> '' AND mode NOT IN ('IAA', 'IAAP', 'IAP')
UNION ALL
SELECT 'products' AS sheet, product, CAST(NULL AS VARCHAR) AS task_name, 'has_cashout' AS "column", has_cashout AS value
FROM products WHERE has_cashout IS NOT NULL AND has_cashout <> '' AND has_cashout NOT IN ('有', '无')
UNION ALL
SELECT 'products' AS sheet, product, CAST(NULL AS VARCHAR) AS task_name, 'tiered_pricing' AS "column", tiered_pricing AS value
FROM products WHERE tiered_pricing IS NOT NULL AND tiered_pricing <> '' AND tiered_pricing NOT IN ('是', '否')
UNION ALL
SELECT 'tasks' AS sheet, product, task_name AS task_name, 'task_type' AS "column", task_type AS value
FROM tasks WHERE task_type IS NOT NULL AND task_type <> '' AND task_type NOT IN ('日常任务', '激励广告', '社交任务', '成长任务', '成就任务', '活动任务', '新手任务')
UNION ALL
SELECT 'tasks' AS sheet, product, task_name AS task_name, 'repeatability' AS "column", repeatability AS value
FROM tasks WHERE repeatability IS NOT NULL AND repeatability <> '' AND repeatability NOT IN ('可重复', '不可重复', '每日1次', '每周1次')
