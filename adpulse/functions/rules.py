"""Classification rule sets, placement lists and allowed-value lists, as plain data.

A rule set is an ordered list of ``(code, substrings)``; the first code whose
substring occurs in the text wins. Matching is case-sensitive. The sets look
alike but differ on purpose, per report; merging them would change results.
"""

from __future__ import annotations

# Failure-reason codes and the substrings that identify them in SDK error texts.
JS_ENGINE = ("js_engine", ("Javascript",))
DNS = ("dns", ("Unable to resolve host",))
SSL = ("ssl", ("SSL", "Connection reset", "end of stream"))
SSL_NARROW = ("ssl", ("SSL", "Connection reset"))
NO_FILL = ("no_fill", ("No fill", "eCPM floor"))
NETWORK = ("network", ("Network error",))
SDK_INTERNAL = ("sdk_internal", ("Internal error",))
NATIVE_RESPONSE = ("native_response", ("native ad response",))
RATE_LIMIT = ("rate_limit", ("Too many",))
HTTP = ("http", ("HTTP response code",))

# Show-failure message codes (English and Chinese SDK messages).
NOT_FOREGROUND = ("not_foreground", ("foreground", "前台"))
SHOW_TIMEOUT = ("show_timeout", ("Timeout", "超时"))
LOAD_FAILED = ("load_failed", ("load is failed", "加载失败"))

# Load-failure reasons, used by the reason tables and the per-dimension breakdowns.
LOAD_REASONS = [JS_ENGINE, DNS, SSL, NO_FILL, NETWORK, SDK_INTERNAL, NATIVE_RESPONSE, RATE_LIMIT, HTTP]
# Show-failure reasons.
SHOW_REASONS = [NOT_FOREGROUND, SHOW_TIMEOUT, LOAD_FAILED]
# Connectivity failures; other texts are dropped.
CONNECTIVITY = [DNS, SSL, NETWORK]
# Per-user failure labels: ssl comes last and without "end of stream".
USER_LABELS = [JS_ENGINE, DNS, NO_FILL, NETWORK, SSL_NARROW]
# Per-placement reasons: the load reasons without native_response and http.
PLACEMENT_REASONS = [JS_ENGINE, DNS, SSL, NO_FILL, NETWORK, SDK_INTERNAL, RATE_LIMIT]
# Blocklist labels, searched in the whole envelope text.
BLOCKLIST_LABELS = [JS_ENGINE, DNS, SSL_NARROW]
# Envelope texts that keep a device off the blocklist.
BLOCKLIST_EXCLUDE = ("No fill", "eCPM floor")

# The twelve ad placements, in report column order.
PLACEMENTS = [
    "cold_start_app_open", "hot_start_app_open", "play_interstitial", "home_grid",
    "for_you_interstitial", "search_grid", "guide_page_1", "guide_page_2",
    "first_language_screen", "for_you_native_slide_page", "personal_center", "favorites",
]

# Display labels of the placements (Chinese dashboard names), in the same order.
PLACEMENT_LABELS = {
    "cold_start_app_open": "冷启动",
    "hot_start_app_open": "热加载",
    "play_interstitial": "播放插屏",
    "home_grid": "首页列表",
    "for_you_interstitial": "推荐页插屏",
    "search_grid": "搜索页",
    "guide_page_1": "引导页 - 1",
    "guide_page_2": "引导页 - 2",
    "first_language_screen": "引导页 - 语言",
    "for_you_native_slide_page": "推荐原生滑动",
    "personal_center": "个人中心",
    "favorites": "收藏页",
}
UNKNOWN_PLACEMENT_LABEL = "未知"

# Allowed values of the hand-filled sheets in the full workbook.
FULL_DOMAINS = {
    "products": {
        "mode": ["IAA", "IAAP", "IAP"],
        "has_coins": ["有", "无", "不确定"],
        "has_cashout": ["有", "无", "不确定"],
        "has_membership": ["有", "无", "不确定"],
        "tiered_pricing": ["是", "否", "不确定"],
        "paid_bypass": ["是", "否", "不确定"],
    },
    "tasks": {
        "task_type": ["日常任务", "激励广告任务", "社交任务", "成长任务", "成就任务", "活动任务", "新手任务"],
        "repeatability": ["可重复", "不可重复", "每日1次", "每周1次", "限时1次"],
    },
}

# Allowed values in the compact workbook.
COMPACT_DOMAINS = {
    "products": {
        "mode": ["IAA", "IAAP", "IAP"],
        "has_cashout": ["有", "无"],
        "tiered_pricing": ["是", "否"],
    },
    "tasks": {
        "task_type": ["日常任务", "激励广告", "社交任务", "成长任务", "成就任务", "活动任务", "新手任务"],
        "repeatability": ["可重复", "不可重复", "每日1次", "每周1次"],
    },
}
