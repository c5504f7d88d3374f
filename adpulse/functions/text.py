"""Rule-driven text classification, code labels and keyword filters."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_any(text, needles: Iterable[str]) -> Column:
    """True when the text holds any of the substrings (null text gives null)."""
    text = _col(text)
    out = None
    for needle in needles:
        test = text.contains(needle)
        out = test if out is None else (out | test)
    return out if out is not None else F.lit(False)


def classify(text, rules: Sequence[tuple[str, Sequence[str]]], fallback=None) -> Column:
    """First rule whose substring occurs in ``text``; else ``fallback``.

    ``fallback`` is a Column, a literal, or None for null.
    """
    text = _col(text)
    expr = None
    for code, needles in rules:
        cond = contains_any(text, needles)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    if fallback is None:
        return expr
    fb = fallback if isinstance(fallback, Column) else F.lit(fallback)
    return expr.otherwise(fb)


def raw_or(text, default: str) -> Column:
    """The text itself, or ``default`` when it is null."""
    return F.coalesce(_col(text), F.lit(default))


def label(code, mapping: dict[str, str], null_label: str) -> Column:
    """Map listed codes to labels; unlisted codes pass through; null gets ``null_label``."""
    code = _col(code)
    expr = None
    for key, value in mapping.items():
        cond = code == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return F.coalesce(expr.otherwise(code), F.lit(null_label))


def blank_to(text, default: str) -> Column:
    """``default`` for null or empty text; other text as written."""
    text = _col(text)
    return F.when(text.isNull() | (text == ""), F.lit(default)).otherwise(text)


def network_type(wifi) -> Column:
    """``wifi`` only for a JSON ``true``; everything else counts as cellular."""
    return F.when(_col(wifi) == F.lit(True), F.lit("wifi")).otherwise(F.lit("cellular"))
