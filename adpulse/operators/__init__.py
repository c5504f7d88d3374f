"""Reusable table operators; none of them knows about ads.

All take and return DataFrames and stay lazy. Global totals are attached as
one-row scalar subqueries rather than through an unpartitioned window or a
cross join, so a large grouped result never funnels through one task.
"""

from adpulse.operators.aggregate import (
    breakdown, entity_histogram, funnel_steps, pivot_sums, share_of_total, top_k, with_scalars, with_total,
)
from adpulse.operators.state import latest_per_key, latest_struct, period_change
from adpulse.operators.joins import align_series, with_cohort

__all__ = [
    "breakdown", "entity_histogram", "funnel_steps", "pivot_sums", "share_of_total", "top_k",
    "with_scalars", "with_total", "latest_per_key", "latest_struct", "period_change", "align_series", "with_cohort",
]
