"""Shortest round-trip text for doubles, laid out the way Java prints them.

Spark's cast to string uses the JVM's ``Double.toString``, which on Java 17 can print one digit too
many (``1.0E23`` prints as ``9.999999999999999E22``). Reports need the shortest decimal that reads back
as the same double, so the digits come from Python's ``repr`` inside an Arrow-batched UDF, and only
the layout follows Java: plain notation for magnitudes in [1e-3, 1e7), otherwise ``d.dddE[-]n``,
always with at least one digit after the point.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def java_double_text(x: float | None) -> str | None:
    """Shortest round-trip digits of `x` in Java's ``Double.toString`` layout."""
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None if x is None else "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    text = repr(abs(float(x)))
    mantissa, _, exp_text = text.partition("e")
    exponent = int(exp_text) if exp_text else 0
    whole, _, frac = mantissa.partition(".")
    digits = (whole + frac).lstrip("0")
    point = len(whole) + exponent
    if whole.strip("0") == "":
        leading_zeros = len(frac) - len(frac.lstrip("0"))
        point = exponent - leading_zeros
    digits = digits.rstrip("0") or "0"
    # value = 0.digits * 10**point
    magnitude = abs(x)
    if 1e-3 <= magnitude < 1e7:
        if point <= 0:
            return sign + "0." + "0" * (-point) + digits
        if point >= len(digits):
            return sign + digits + "0" * (point - len(digits)) + ".0"
        return sign + digits[:point] + "." + digits[point:]
    rest = digits[1:] or "0"
    return f"{sign}{digits[0]}.{rest}E{point - 1}"


@pandas_udf(StringType())
def _java_double_text_udf(values: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(v) else java_double_text(float(v)) for v in values], dtype=object)


def double_text(col: Column) -> Column:
    """Column version of :func:`java_double_text`; NULL stays NULL."""
    return _java_double_text_udf(col.cast("double"))


def double_text_or(col: Column, marker: str) -> Column:
    """Number text, or `marker` when the value is NULL."""
    return F.coalesce(double_text(col), F.lit(marker))


def share_sum(share: Column) -> Column:
    """The sum of shares of one whole, the same whatever order Spark adds them in.

    Adding doubles rounds differently in each order, so pages with equal in-links could get ranks that
    differ in their last bits. Here each share is cut into two whole numbers, which add exactly: units
    of 2**-60, and what is left in units of 2**-90. The total may reach 8.
    """
    scaled = share * 2.0**60
    units = F.floor(scaled)
    rest = F.floor((scaled - units) * 2.0**30)
    return F.sum(units) / 2.0**60 + F.sum(rest) / 2.0**90
