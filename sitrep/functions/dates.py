"""Date formats, spreadsheet day numbers and ISO weeks.

Weeks are ISO 8601 weeks: they start on Monday and week 1 holds the year's
first Thursday.  A week is carried as the date of its Monday, which orders and
compares correctly across year ends (a bare week number does not).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitrep.functions._col import as_col

# Day 0 of spreadsheet day numbers.
SPREADSHEET_EPOCH = "1899-12-30"

# Accepted text forms of a date, tried in this order: (shape, Spark pattern).
# The shape is checked first so that a pattern never reads part of a longer
# text; a text of the right shape that is no real date (31/02/2021) is NULL.
DATE_FORMATS = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "dd/MM/yyyy"),
    (r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}$", "d-MMM-yy"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss"),
]


def is_whole_number_text(c) -> Column:
    """True when the (trimmed) text is a run of digits."""
    return F.coalesce(F.trim(as_col(c)).rlike(r"^[0-9]+$"), F.lit(False))


def excel_date(n) -> Column:
    """Spreadsheet day number (number or digit text) to a date: 1899-12-30
    plus the whole days of n."""
    days = F.floor(as_col(n).cast("double")) if not isinstance(n, str) else F.floor(F.col(n).cast("double"))
    return F.date_add(F.lit(SPREADSHEET_EPOCH).cast("date"), days.try_cast("int"))


def _title_month(t: Column) -> Column:
    # Month abbreviations are matched without regard to case.
    return F.concat(F.substring_index(t, "-", 1), F.lit("-"),
                    F.initcap(F.lower(F.split_part(t, F.lit("-"), F.lit(2)))),
                    F.lit("-"), F.substring_index(t, "-", -1))


def parse_mixed_date(c, day_numbers: bool = True) -> Column:
    """Trimmed text read as the first of the DATE_FORMATS that fits, or (with
    ``day_numbers``) a whole number of days after 1899-12-30.  Anything else,
    impossible dates included, gives NULL."""
    t = F.trim(as_col(c))
    parsed = []
    for shape, pattern in DATE_FORMATS:
        text = _title_month(t) if "MMM" in pattern else t
        if "HH" in pattern:
            value = F.try_to_timestamp(text, F.lit(pattern)).cast("date")
        else:
            value = F.try_to_date(text, pattern)
        parsed.append(F.when(t.rlike(shape), value))
    if day_numbers:
        parsed.append(F.when(t.rlike(r"^[0-9]+$"), excel_date(t)))
    return F.coalesce(*parsed)


def utc_day(t) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(as_col(t)) / 86_400_000_000).cast("int"))


def utc_date(c) -> Column:
    """Date of an ISO date-time text, in UTC: a text that names its zone is
    converted, any other is taken as UTC.  Bad text gives NULL."""
    x = as_col(c)
    instant = F.try_to_timestamp(x)
    return F.coalesce(F.when(x.rlike(r"T.*(Z|[+-]\d\d:?\d\d)$"), utc_day(instant)).otherwise(instant.cast("date")),
                      F.try_to_date(x))


def week_start(d) -> Column:
    """Monday of the ISO week holding date d."""
    return F.trunc(as_col(d), "week")


def iso_year(d) -> Column:
    """ISO 8601 week-numbering year of d."""
    return F.extract(F.lit("YEAROFWEEK"), as_col(d)).cast("int")


def iso_week(d) -> Column:
    """ISO 8601 week number of d."""
    return F.weekofyear(as_col(d))


def week_label(d) -> Column:
    """'2020 W53' style label of the ISO week holding d."""
    return F.concat(iso_year(d).cast("string"), F.lit(" W"),
                    F.lpad(iso_week(d).cast("string"), 2, "0"))


def iso_week_start(year, week) -> Column:
    """Monday of ISO week ``week`` of ISO year ``year``: the Monday of the week
    holding 4 January, plus 7 (week - 1) days.  Holds for any year."""
    jan4 = F.make_date(as_col(year), F.lit(1), F.lit(4))
    return F.date_add(F.trunc(jan4, "week"), (as_col(week) - 1) * 7)


def valid_iso_week(year, week) -> Column:
    """True when (year, week) names a real ISO week: 1..53, and 53 only in a
    year that has 53 weeks."""
    w = as_col(week)
    start = iso_week_start(year, F.when((w >= 1) & (w <= 53), w))
    return F.coalesce((w >= 1) & (w <= 53) & (iso_year(start) == as_col(year)), F.lit(False))


def month_start(d) -> Column:
    """First day of the month of d."""
    return F.trunc(as_col(d), "month")


def days_between(start, end) -> Column:
    """Whole days from start to end (negative when end is earlier)."""
    return F.datediff(as_col(end), as_col(start))


def is_stale(last, as_of, days: int = 7) -> Column:
    """True when the last report is on or before ``as_of - days``, or there is
    no report at all."""
    end = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    return F.coalesce(as_col(last) <= F.date_sub(end, days), F.lit(True))
