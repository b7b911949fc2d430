"""Scalar column expressions.

All of them except ``title_key`` are built-in Spark expressions, so they stay
inside whole-stage code generation. ``title_key`` needs full Unicode case
folding, which Spark's ``lower`` does not do, so it is an Arrow-batched pandas
UDF.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """Money text such as ``$1,085.00`` as a double.

    Every ``$`` and ``,`` is removed and the rest must be a plain decimal number
    without a sign; NULL, empty or any other text gives NULL.
    """
    c = _col(c)
    plain = F.replace(F.replace(c, F.lit("$")), F.lit(","))
    return F.when(~c.rlike("[^$,0-9.]"), plain.try_cast(T.DoubleType()))


def listing_flag(c: str | Column) -> Column:
    """Calendar availability flag: ``t`` is true, ``f`` is false, anything else NULL."""
    c = _col(c)
    return F.when(c == "t", F.lit(True)).when(c == "f", F.lit(False))


def city_or_market(city: str | Column = "city", market: str | Column = "market") -> Column:
    """The row's own city when set, else the name of the market file it came from."""
    return F.coalesce(_col(city), _col(market))


def year_number(c: str | Column) -> Column:
    return F.year(_col(c)).cast(T.LongType())


def month_number(c: str | Column) -> Column:
    return F.month(_col(c)).cast(T.LongType())


def in_year(c: str | Column, year: int) -> Column:
    """The date falls in ``year``, written as a date range so that the filter
    reaches the Parquet scan (a filter on ``year(date)`` does not)."""
    c = _col(c)
    return (c >= F.lit(dt.date(year, 1, 1))) & (c < F.lit(dt.date(year + 1, 1, 1)))


def in_later_year(c: str | Column, year: int) -> Column:
    """The date falls in a year after ``year``, as a pushable date bound."""
    return _col(c) >= F.lit(dt.date(year + 1, 1, 1))


def month_start(c: str | Column) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def is_weekend(c: str | Column) -> Column:
    """True on Fridays and Saturdays, the nights that usually cost more."""
    return F.dayofweek(_col(c)).isin(6, 7)


def percent_change(old: str | Column, new: str | Column) -> Column:
    """100 x (new - old) / old; NULL when old is 0 or either side is NULL."""
    old, new = _col(old), _col(new)
    return F.try_divide(F.lit(100) * (new - old), old)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator; NULL when the divisor is 0 or either side is NULL."""
    return F.try_divide(_col(numerator), _col(denominator))


@F.pandas_udf(T.StringType())
def _fold(s: pd.Series) -> pd.Series:
    return s.str.strip().str.casefold()


def title_key(c: str | Column) -> Column:
    """A title trimmed of outer white space and fully case-folded, for matching."""
    return _fold(_col(c))
