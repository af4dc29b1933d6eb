"""Column expressions shared by the operators.

Everything here builds a JVM-side Column, so callers stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sky condition classes, in the order reports list them.
SKY_CLASSES = ["Clear", "Partly Cloudy", "Overcast"]
# Lower bounds of the clear-sky index for the Clear and Partly Cloudy classes.
CLEAR_MIN_INDEX = 0.85
PARTLY_MIN_INDEX = 0.4


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_ts(year="year", month="month", day="day", hour="hour", minute="minute") -> Column:
    """Local wall-clock reading time; NULL when the parts form no valid time."""
    return F.try_make_timestamp_ntz(
        col(year).cast("int"), col(month).cast("int"), col(day).cast("int"),
        col(hour).cast("int"), col(minute).cast("int"), F.lit(0),
    )


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so comparisons treat it as missing."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def clear_sky_index(ghi="ghi", clearsky_ghi="clearsky_ghi") -> Column:
    """k = GHI / clear-sky GHI when the divisor is positive, else NULL; not clipped."""
    g, cs = col(ghi), col(clearsky_ghi)
    return F.when((cs > 0) & g.isNotNull(), g.cast("double") / cs.cast("double"))


def sky_condition(k: str | Column = "k") -> Column:
    """Clear for k >= 0.85, Partly Cloudy for 0.4 <= k < 0.85, Overcast below; NULL stays NULL."""
    k = col(k)
    return (F.when(k >= CLEAR_MIN_INDEX, F.lit("Clear"))
            .when(k >= PARTLY_MIN_INDEX, F.lit("Partly Cloudy"))
            .when(k.isNotNull(), F.lit("Overcast")))


def cyclical_time_columns(ts: str | Column = "ts") -> dict[str, Column]:
    """Sine and cosine of the time of day, month and day of year.

    The day-of-year period is 366 in every year, leap or not, so 31 December
    and 1 January land close together.
    """
    t = col(ts)
    h = F.hour(t) + F.minute(t) / F.lit(60.0)
    m = F.month(t).cast("double")
    d = F.dayofyear(t).cast("double")
    two_pi = 2.0 * math.pi
    return {
        "hour_sin": F.sin(h * two_pi / 24.0), "hour_cos": F.cos(h * two_pi / 24.0),
        "month_sin": F.sin(m * two_pi / 12.0), "month_cos": F.cos(m * two_pi / 12.0),
        "doy_sin": F.sin(d * two_pi / 366.0), "doy_cos": F.cos(d * two_pi / 366.0),
    }


def sample_key(seed, row_id: str | Column = "reading_id") -> Column:
    """Portable pseudo-random rank key of a row for a seed.

    The first 15 hex digits of md5('<seed>:<row id>') read as a BIGINT. It
    depends only on the seed and the row id, so a draw is the same however
    the data is partitioned, and any SQL engine with md5 can reproduce it.
    """
    text = F.concat(F.lit(str(seed)), F.lit(":"), col(row_id).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def pearson(a: str | Column, b: str | Column) -> Column:
    """Pearson correlation aggregate over rows where both sides are non-null.

    NULL with fewer than two pairs or zero variance on either side, where
    Spark's own ``corr`` would divide by zero.
    """
    a, b = col(a).cast("double"), col(b).cast("double")
    sxx, syy, sxy = F.regr_sxx(b, a), F.regr_syy(b, a), F.regr_sxy(b, a)
    n = F.regr_count(b, a)
    return F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def pair_count(a: str | Column, b: str | Column) -> Column:
    return F.regr_count(col(b).cast("double"), col(a).cast("double"))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is zero or NULL."""
    return F.when(den != 0, num / den)
