"""adpulse: ad-monetization analytics for mobile apps, built on Spark DataFrames.

The library turns two raw event logs (the ad SDK log and the app analytics log,
both carrying nested JSON payloads) and a few hand-filled product sheets into
the reports an ad-operations team reads every day: delivery funnels, failure
attribution, device blocklists, revenue and eCPM tables, A/B cohort
comparisons, daily installs / ARPU / active users and each user's latest state.

Every report is a lazy DataFrame transformation; nothing is collected to the
driver inside an operator.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
