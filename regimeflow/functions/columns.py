"""Column expressions used when cleaning and deriving trade fields.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regimeflow.schema import RATIO_GUARD

# Day-first wall clock as the venue exports it: d-m-yyyy H:M, one or two
# digits per field except the year.
_IST_PATTERN = r"^(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A double with NaN turned into NULL, so aggregates skip it."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def parse_day_first_wallclock(c: str | Column) -> Column:
    """Parse ``d-m-yyyy H:M`` text into a TIMESTAMP_NTZ wall-clock value.

    The layout is checked with one regular expression, the five fields are
    split out and assembled with
    ``try_make_timestamp_ntz``: unpadded fields parse, impossible dates or
    times and any other layout give NULL, and no session time zone is
    applied (so no daylight-saving gap can move the value).
    """
    c = col(c)
    part = F.split(c, "[- :]")
    day, month, year, hour, minute = (part[i].cast("int") for i in range(5))
    return F.when(
        c.rlike(_IST_PATTERN),
        F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0)),
    )


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of an instant, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / micros_per_day).cast("int"))


def contains_flag(c: str | Column, text: str) -> Column:
    """Case-sensitive substring test; NULL input is false."""
    return F.coalesce(col(c).contains(text), F.lit(False))


def startswith_flag(c: str | Column, text: str) -> Column:
    """Case-sensitive prefix test; NULL input is false."""
    return F.coalesce(col(c).startswith(text), F.lit(False))


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Two-sided clamp that keeps NULL as NULL."""
    c = col(c)
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def guarded_ratio(num: str | Column, den: str | Column, guard: float = RATIO_GUARD) -> Column:
    """``num / (den + guard)``: a zero denominator gives a large finite value."""
    return col(num) / (col(den) + F.lit(guard))


def win_rate(x: str | Column) -> Column:
    """Aggregate: share of rows with x > 0; zero and NULL count as non-wins."""
    return F.count_if(col(x) > 0) / F.count(F.lit(1))


def sum_or_zero(x: str | Column) -> Column:
    """Aggregate: sum of non-NULL values, 0 when there are none."""
    return F.coalesce(F.sum(col(x)), F.lit(0.0))


def realized_flag() -> Column:
    """True when gross closed PnL is not 0; a NULL closed PnL counts as
    realized (it is not known to be 0)."""
    return ~F.col("closed_pnl").eqNullSafe(F.lit(0.0))
