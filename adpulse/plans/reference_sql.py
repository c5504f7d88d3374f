"""Reference SQL (DuckDB dialect) that states what a report returns.

Each ``sql/<report>.sql`` file is written from the report's definition, not
from the Spark code, and reads the raw tables under their own names. Shared
decoding steps live in ``sql/decoded_*.sql`` and are prepended as CTEs.
"""

from __future__ import annotations

import re
from importlib import resources

_CTES = {"ad_decoded": "decoded_ad_events.sql", "app_decoded": "decoded_app_events.sql",
         "request_journeys": "decoded_request_journeys.sql"}


def _read(filename: str) -> str:
    return resources.files("adpulse.plans.sql").joinpath(filename).read_text(encoding="utf-8")


def names() -> list[str]:
    """Reports that have a reference query."""
    files = resources.files("adpulse.plans.sql").iterdir()
    out = [f.name[:-4] for f in files if f.name.endswith(".sql") and not f.name.startswith("decoded_")]
    return sorted(out)


def reference_sql(name: str) -> str:
    """The full reference query of one report, with its decoding CTEs."""
    body = _read(f"{name}.sql")
    ctes = [_read(f) for cte, f in _CTES.items() if re.search(rf"\b{cte}\b", body)]
    if not ctes:
        return body
    prefix = ",\n".join(c.strip() for c in ctes)
    stripped = body.lstrip()
    if stripped[:4].upper() == "WITH":
        return "WITH " + prefix + ",\n" + stripped[4:]
    return "WITH " + prefix + "\n" + stripped
