"""Exact ratios and half-away-from-zero rounding.

Binary doubles round ``x.xx5`` unpredictably, so percentages of counts are
computed with integer arithmetic and money is rounded as decimals; the result
is cast to double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _lit(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def _idiv(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def rounded_ratio(num, den, places: int = 2, scale: int = 1, zero=None) -> Column:
    """``num * scale / den`` rounded half away from zero to ``places``, as double.

    Both operands must be integral. A zero or null denominator gives ``zero``
    (null by default).
    """
    num, den = _lit(num).cast("decimal(38,0)"), _lit(den).cast("decimal(38,0)")
    factor = scale * 10 ** places
    mag = _idiv(F.abs(num) * F.lit(2 * factor) + F.abs(den), F.abs(den) * F.lit(2))
    sign = F.signum(num) * F.signum(den)
    value = (mag * sign).cast("double") / F.lit(float(10 ** places))
    out = F.when(den != 0, value)
    if zero is not None:
        out = F.coalesce(out, F.lit(float(zero)))
    return out


def pct(num, den, places: int = 2, zero=None) -> Column:
    """Percentage ``num / den * 100`` with exact half-away-from-zero rounding."""
    return rounded_ratio(num, den, places=places, scale=100, zero=zero)


def round_money(value, places: int = 4) -> Column:
    """Round a decimal half away from zero and hand it out as double."""
    return F.round(_lit(value), places).cast("double")


def decimal_ratio(num, den, places: int, zero=None) -> Column:
    """Decimal ``num / den`` rounded half away from zero; ``zero`` on a zero denominator."""
    num, den = _lit(num), _lit(den)
    value = F.round(F.try_divide(num.cast("decimal(38,10)"), den.cast("decimal(38,10)")), places)
    out = F.when(den != 0, value.cast("double"))
    if zero is not None:
        out = F.coalesce(out, F.lit(float(zero)))
    return out


def unscaled(value, places: int) -> Column:
    """A decimal with at most ``places`` decimals as an exact integer count of 10^-places."""
    return (_lit(value).cast("decimal(38,10)") * F.lit(10 ** places)).cast("decimal(38,0)")


def money_ratio(money, places_in: int, den, places_out: int, zero=None) -> Column:
    """``money / den`` rounded half away from zero to ``places_out``, computed exactly.

    ``money`` must already be rounded to ``places_in`` decimals.
    """
    units = unscaled(money, places_in)
    den = _lit(den).cast("decimal(38,0)")
    if places_out >= places_in:
        r = rounded_ratio(units * F.lit(10 ** (places_out - places_in)), den, places=0)
    else:
        r = rounded_ratio(units, den * F.lit(10 ** (places_in - places_out)), places=0)
    out = F.when(den != 0, r / F.lit(float(10 ** places_out)))
    if zero is not None:
        out = F.coalesce(out, F.lit(float(zero)))
    return out
