"""Typing of raw order dates and clock times.

Order lines carry US dates as ``M/D/YY`` text (month and day with one or two
digits) and 12-hour clock text ``h:mm:ss AM``. Both are parsed with regular
expressions and strict date construction, so every malformed value becomes
NULL instead of failing the job or being guessed at.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"
CLOCK_12H_PATTERN = r"^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9]) (AM|PM)\z"

# Two-digit years from this value up are read as 19YY, below it as 20YY.
CENTURY_PIVOT = 70


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_us_date(c, pivot: int = CENTURY_PIVOT) -> Column:
    """``M/D/YY`` text to a date; any other shape or an impossible day gives NULL.

    One regular-expression test checks the shape; the parts are then sliced
    out with plain string functions and cast, which rejects impossible days.
    """
    text = _col(c)
    month = F.substring_index(text, "/", 1)
    day = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    yy = F.substring_index(text, "/", -1).try_cast("int")
    year = yy + F.when(yy >= pivot, 1900).otherwise(2000)
    iso = F.concat_ws("-", year.cast("string"), month, day)
    return F.when(text.rlike(US_DATE_PATTERN), iso.try_cast("date"))


def parse_clock_12h(c) -> Column:
    """``h:mm:ss AM|PM`` text to 24-hour ``HH:mm:ss`` text; anything else gives NULL."""
    text = _col(c)
    hour = F.substring_index(text, ":", 1).try_cast("int")
    minutes_seconds = F.substring_index(F.substring_index(text, " ", 1), ":", -2)
    hour24 = (hour % 12) + F.when(text.endswith("PM"), 12).otherwise(0)
    formatted = F.concat(F.lpad(hour24.cast("string"), 2, "0"), F.lit(":"), minutes_seconds)
    return F.when(text.rlike(CLOCK_12H_PATTERN) & hour.between(1, 12), formatted)
