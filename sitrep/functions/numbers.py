"""Soft number parsing and rates.

Spark 4 runs with ANSI mode on, where a plain cast of bad text raises and a
division by zero raises.  Registers hold 'n/a', '', '1,204', '-' and the like in
number columns, and rates are often taken over empty groups, so every
conversion here yields NULL instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitrep.functions._col import as_col

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent.  Text such as 'NaN' or 'Infinity' is not a count.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def to_number(c, drop_commas: bool = True) -> Column:
    """Trimmed text as a double, thousands commas removed; else NULL."""
    t = F.trim(as_col(c).cast("string"))
    if drop_commas:
        t = F.regexp_replace(t, ",", "")
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def to_whole_number(c) -> Column:
    """Trimmed text read as a whole number ('1007', ' 1007', '1007.0' give
    1007); any other text, or a fraction, gives NULL."""
    d = to_number(c, drop_commas=False)
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def age_years(c, low: float = 0.0, high: float = 120.0) -> Column:
    """Age text as years when it parses and lies in [low, high]; else NULL."""
    d = to_number(c, drop_commas=False)
    return F.when((d >= low) & (d <= high), d)


def safe_ratio(num, den) -> Column:
    """num / den as a double; NULL when either is NULL or den is 0."""
    return F.try_divide(as_col(num).cast("double"), as_col(den).cast("double"))


def per(num, den, scale: float) -> Column:
    """Rate per ``scale`` (10,000, 1,000,000, ...); NULL when den is NULL or 0."""
    return F.try_divide(as_col(num).cast("double") * F.lit(float(scale)),
                        as_col(den).cast("double"))


def rate(num, den, scale: float = 1.0, max_value: float | None = None) -> Column:
    """num / den x ``scale`` (a share, a rate per 10,000, an occupancy);
    NULL when den is NULL or 0, and NULL above ``max_value`` when given (an
    occupancy over 100 % is a typing error, not a figure)."""
    r = per(num, den, scale)
    return r if max_value is None else F.when(r <= F.lit(float(max_value)), r)
