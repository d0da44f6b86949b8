"""Column expressions shared by the report jobs."""

from sitrep.functions.text import (clean_token, squish, normalised, first_number,
                                   strip_prefix_word, blank_to_null)
from sitrep.functions.numbers import to_number, to_whole_number, age_years, safe_ratio, per, rate
from sitrep.functions.dates import (excel_date, parse_mixed_date, is_whole_number_text,
                                    week_start, iso_year, iso_week, week_label,
                                    iso_week_start, valid_iso_week, month_start, utc_date,
                                    days_between, is_stale)

__all__ = [
    "clean_token", "squish", "normalised", "first_number", "strip_prefix_word", "blank_to_null",
    "to_number", "to_whole_number", "age_years", "safe_ratio", "per", "rate",
    "excel_date", "parse_mixed_date", "is_whole_number_text", "week_start", "iso_year",
    "iso_week", "week_label", "iso_week_start", "valid_iso_week", "month_start", "utc_date",
    "days_between", "is_stale",
    
    
]
