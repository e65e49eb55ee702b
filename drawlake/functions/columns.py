"""Column expressions for the campaign's business rules.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
Date parts are computed from the UTC instant directly, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The campaign's zone overrides: a retailer in this exact state (case and spaces count) is
# reported in this zone, whatever its own zone says.
ZONE_OVERRIDES: dict[str, str] = {"West Bengal": "East", "Karnataka": "South 2"}

# A draw entry is valid when its quantity lies strictly between these bounds.
QUANTITY_BOUNDS: tuple[int, int] = (0, 10000)

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_trim(c: str | Column) -> Column:
    """Remove leading and trailing ASCII spaces only (tabs and no-break spaces stay)."""
    return F.btrim(_col(c), F.lit(" "))


def is_usable_state(c: str | Column = "state") -> Column:
    """True when the state is not NULL and not empty after removing ASCII spaces."""
    return _col(c).isNotNull() & (ascii_trim(c) != F.lit(""))


def valid_quantity(c: str | Column = "quantity",
                   bounds: tuple[int, int] = QUANTITY_BOUNDS) -> Column:
    """Exact-decimal test ``lo < quantity < hi``; NULL is not valid."""
    lo, hi = bounds
    q = _col(c)
    return F.coalesce((q > F.lit(lo)) & (q < F.lit(hi)), F.lit(False))


def zone_override(state: str | Column = "state", zone: str | Column = "zone",
                  rules: Mapping[str, str] = ZONE_OVERRIDES) -> Column:
    """The zone after the state overrides (exact, case-sensitive state match)."""
    expr = None
    for state_value, zone_value in rules.items():
        cond = _col(state) == F.lit(state_value)
        expr = F.when(cond, F.lit(zone_value)) if expr is None else expr.when(cond, F.lit(zone_value))
    return _col(zone) if expr is None else expr.otherwise(_col(zone))


def to_int(c: str | Column) -> Column:
    """Truncate toward zero to int; NULL when outside the int range."""
    return _col(c).try_cast("int")


def _micros(ts: str | Column) -> Column:
    return F.unix_micros(_col(ts))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a UTC instant, independent of the session time zone."""
    m = _micros(ts)
    days = (m - F.pmod(m, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Hour of day 0-23 of a UTC instant."""
    m = F.pmod(_micros(ts), F.lit(_MICROS_PER_DAY))
    return ((m - F.pmod(m, F.lit(_MICROS_PER_HOUR))) / F.lit(_MICROS_PER_HOUR)).cast("int")


def month_key(ts: str | Column) -> Column:
    """``yyyy-MM`` of the UTC date of an instant; NULL for NULL."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def half_up_ratio(numerator: str | Column, denominator: str | Column, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half-up to ``places`` decimals, as a double.

    Done in exact integer arithmetic for a non-negative numerator and positive denominator, so
    a ratio such as 201/200 rounds to 1.01 without binary floating-point surprises.
    """
    scale = 10 ** places
    n = _col(numerator).cast("bigint")
    d = _col(denominator).cast("bigint")
    shifted = n * F.lit(2 * scale) + d
    whole = (shifted - F.pmod(shifted, d * F.lit(2))).cast("decimal(38,0)")
    quotient = (whole / (d * F.lit(2)).cast("decimal(38,0)")).cast("bigint")
    return F.when(d > 0, quotient / F.lit(float(scale)))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Exact difference of two instants in seconds, as a double with fractions kept."""
    return (_micros(later) - _micros(earlier)) / F.lit(1_000_000.0)


def normalized_mobile(c: str | Column = "farmer_mobile") -> Column:
    """Digits of a mobile number; a 12-digit value starting with 91 loses that prefix."""
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.when((F.length(digits) == 12) & digits.startswith("91"),
                  F.substring(digits, 3, 10)).otherwise(digits)
