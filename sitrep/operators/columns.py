"""Column-level verbs: choosing, adding, converting and tagging columns.

Every verb returns a new DataFrame built from projections, so Catalyst prunes
unused columns down to the scan and the work stays in generated code.  The
only verb that looks at the data is ``remove_empty(which="cols")``: it counts
non-NULL values of every column in one aggregate (partial counts per task,
one row at the end) before choosing the columns.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from sitrep.functions.dates import parse_mixed_date
from sitrep.functions.text import clean_token


def remove_empty(df: DataFrame, which: Sequence[str] = ("rows", "cols")) -> DataFrame:
    """Drop rows whose values are all NULL and/or columns that hold no value.

    Columns are judged over the whole frame with one aggregate of non-NULL
    counts; an empty frame keeps its columns.
    """
    out = df
    if "rows" in which:
        out = out.na.drop(how="all")
    if "cols" in which and out.columns:
        counts = out.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}")
                           for i, c in enumerate(out.columns)]).first()
        total = sum(counts)
        if total:
            out = out.select(*[F.col(f"`{c}`") for i, c in enumerate(out.columns)
                               if counts[f"c{i}"] > 0])
    return out


def select_matching(df: DataFrame, contains: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns first, then every other column whose name contains one
    of the texts in ``contains`` (case ignored), in frame order."""
    needles = [t.lower() for t in contains]
    chosen = [c for c in df.columns if c not in keep and any(t in c.lower() for t in needles)]
    return df.select(*[F.col(f"`{c}`") for c in [*keep, *chosen]])


def with_columns(df: DataFrame, columns: Mapping[str, Column], after: str | None = None) -> DataFrame:
    """Add or replace columns.  New columns go right after ``after`` (at the
    end when not given); replaced columns keep their place."""
    out = df.withColumns(dict(columns))
    if after is None:
        return out
    new = [c for c in columns if c not in df.columns]
    order = []
    for c in df.columns:
        order.append(c)
        if c == after:
            order.extend(new)
    return out.select(*[F.col(f"`{c}`") for c in order])


def across(df: DataFrame, columns: Sequence[str], fn: Callable[[Column], Column]) -> DataFrame:
    """Apply one conversion to each listed column, in place."""
    return df.withColumns({c: fn(F.col(f"`{c}`")) for c in columns})


def expand_struct(df: DataFrame, col: str, prefix: str = "") -> DataFrame:
    """Replace a struct column by its fields (named ``prefix + field``)."""
    fields = df.schema[col].dataType
    if not isinstance(fields, StructType):
        raise TypeError(f"{col} is not a struct column")
    rest = [F.col(f"`{c}`") for c in df.columns if c != col]
    return df.select(*rest, *[F.col(f"`{col}`.`{f.name}`").alias(f"{prefix}{f.name}")
                              for f in fields.fields])


def clean_values(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Text values as stable tokens: lower case, trimmed, each run of other
    characters than a-z/0-9 as '_' ('Camp 4 Ext' -> 'camp_4_ext'); '' becomes
    NULL.  Applies to every string column unless ``columns`` is given."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return across(df, columns, clean_token)


def tag(df: DataFrame, name: str, value) -> DataFrame:
    """Add a constant column naming the source of every row."""
    return df.withColumn(name, F.lit(value))


def clean_dates(df: DataFrame, pattern: str) -> DataFrame:
    """Parse every column whose name matches ``pattern`` (a regex) as a date of
    mixed format; text that is no date becomes NULL."""
    rx = re.compile(pattern)
    return across(df, [c for c in df.columns if rx.search(c)], parse_mixed_date)


def option_flags(df: DataFrame, col: str, options: Mapping[str, str],
                 sep: str = r"\s+") -> DataFrame:
    """One boolean column per option of a multi-select answer ('1 3'): column
    ``name`` is True when ``code`` is among the answer's codes; an empty or
    NULL answer gives False everywhere."""
    codes = F.split(F.trim(F.col(col)), sep)
    return df.withColumns({name: F.coalesce(F.array_contains(codes, F.lit(code)), F.lit(False))
                           for code, name in options.items()})
