"""Scalar column expressions.

All are compositions of built-in Spark functions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "as_col", "nan_to_null", "missing_temp_to_null", "clip", "clip_changed",
    "calendar_columns", "parse_quote", "invert_rate", "hour_end_stamp", "price_day",
    "sample_std", "population_std", "pearson", "day_diff",
    "TEMP_SENTINEL", "CLIP_LOW", "CLIP_HIGH",
]

# Sentinel that the weather feed writes for an unknown temperature.
TEMP_SENTINEL = -99.9
# Default bounds for clipping hourly prices before daily statistics.
CLIP_LOW = 52.0
CLIP_HIGH = 235.0


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; every other value passes through."""
    return F.nanvl(as_col(c), F.lit(None).cast("double"))


def missing_temp_to_null(c="temp", sentinel: float = TEMP_SENTINEL) -> Column:
    """NaN and the sentinel both mean an unknown temperature."""
    v = nan_to_null(c)
    return F.when(v == F.lit(sentinel), F.lit(None).cast("double")).otherwise(v)


def clip(c, lo: float = CLIP_LOW, hi: float = CLIP_HIGH) -> Column:
    """Clip to [lo, hi]; NULL stays NULL (unlike least/greatest, which turn NULL into lo)."""
    v = as_col(c)
    return F.when(v < F.lit(lo), F.lit(lo)).when(v > F.lit(hi), F.lit(hi)).otherwise(v)


def clip_changed(c, lo: float = CLIP_LOW, hi: float = CLIP_HIGH) -> Column:
    """True where ``clip`` changes the value."""
    v = as_col(c)
    return (v < F.lit(lo)) | (v > F.lit(hi))


def calendar_columns(date_col="date") -> dict[str, Column]:
    """year, month, day of month and day of week with Monday as 0."""
    d = as_col(date_col)
    return {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
        "dayofweek": F.weekday(d).cast("int"),
    }


def parse_quote(c="quote") -> Column:
    """Quote text to a number: strip surrounding white space and every comma.

    Text that does not read as a number ('-', 'n/a', '', prose) gives NULL.
    """
    cleaned = F.regexp_replace(F.regexp_replace(as_col(c), r"^\s+|\s+$", ""), ",", "")
    return cleaned.try_cast("decimal(38,10)").cast("double")


def invert_rate(c, scale: float = 1000.0) -> Column:
    """``scale / x``; zero or NULL gives NULL."""
    return F.try_divide(F.lit(scale), F.when(as_col(c) != 0, as_col(c)))


def hour_end_stamp(date_col="trade_date", hour_col="hour_ending") -> Column:
    """Timestamp at the end of an hour-ending period: hour 24 is the next midnight."""
    return F.timestamp_add("HOUR", as_col(hour_col), as_col(date_col).cast("timestamp_ntz"))


def price_day(stamp_col="datetime") -> Column:
    """Price days run 01:00 to 24:00: a stamp belongs to the date one hour earlier."""
    return F.to_date(F.timestamp_add("HOUR", F.lit(-1), as_col(stamp_col)))


def sample_std(c) -> Column:
    """Sample standard deviation (divisor n - 1); fewer than two values give NULL."""
    return F.when(F.count(as_col(c)) >= 2, F.stddev_samp(as_col(c)))


def population_std(c) -> Column:
    """Population standard deviation (divisor n); no value gives NULL."""
    return F.stddev_pop(as_col(c))


def pearson(x, y) -> Column:
    """Pearson correlation over rows where both sides are non-NULL.

    NULL when fewer than two pairs or either side is constant (Spark's
    ``corr`` would raise on a zero variance under ANSI mode).
    """
    both = as_col(x).isNotNull() & as_col(y).isNotNull()
    px, py = F.when(both, as_col(x)), F.when(both, as_col(y))
    varies = (F.min(px) < F.max(px)) & (F.min(py) < F.max(py))
    return F.when(varies, F.try_divide(F.covar_pop(px, py), F.stddev_pop(px) * F.stddev_pop(py)))


def day_diff(later, earlier) -> Column:
    return F.datediff(as_col(later), as_col(earlier))
