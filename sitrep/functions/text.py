"""Text cleaning expressions.

Registers are typed by hand: case, surrounding blanks, separators and spelling
vary.  These expressions turn such text into stable keys.  They are plain
Spark SQL functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitrep.functions._col import as_col


def blank_to_null(c) -> Column:
    """'' (after trimming) becomes NULL; other text is returned trimmed."""
    t = F.trim(as_col(c))
    return F.when(t != "", t)


def clean_token(c) -> Column:
    """Lower-case, trim, replace each run of characters other than a-z/0-9 by
    '_', strip '_' at both ends; '' becomes NULL.

    'CAMP_13 ' -> 'camp_13', 'Camp 4 Ext' -> 'camp_4_ext', 'ARI/ILI' -> 'ari_ili'.
    """
    s = F.regexp_replace(F.lower(F.trim(as_col(c))), r"[^a-z0-9]+", "_")
    s = F.regexp_replace(s, r"^_+|_+$", "")
    return F.when(s != "", s)


def squish(c) -> Column:
    """Trim and collapse inner white space to one space.  Any Unicode white
    space counts (a no-break space typed into a sheet is white space too)."""
    one = F.regexp_replace(as_col(c), r"(?U)\s+", " ")
    return F.regexp_replace(one, r"^ | $", "")


def normalised(c) -> Column:
    """Lower-case, trimmed, inner white space collapsed."""
    return F.lower(squish(c))


def strip_prefix_word(c, pattern: str) -> Column:
    """Remove a leading word matching ``pattern`` (a regex, no anchors) and the
    blanks after it, from already normalised text."""
    return F.regexp_replace(as_col(c), rf"^(?:{pattern})\s*", "")


def first_number(c) -> Column:
    """The first run of digits in the text as an int, NULL if there is none."""
    digits = F.regexp_extract(as_col(c), r"[0-9]+", 0)
    return F.when(digits != "", digits.try_cast("int"))
