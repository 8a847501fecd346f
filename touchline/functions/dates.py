"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.text import strip_text

# An ISO calendar date, optionally followed by a space or 'T' and a time of
# day (hours 00-23, minutes and seconds 00-59, optional fraction).
ISO_DATE_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_date(col: Column | str, strip: bool = True) -> Column:
    """Parse text into a date without ever failing.

    After trimming, ``YYYY-MM-DD`` naming a real calendar date, optionally
    followed by a time of day, gives that date. Impossible dates, other
    layouts, junk, blank text and null give null. Date and timestamp inputs
    are converted directly. The result depends only on the value itself.
    """
    c = _col(col)
    t = strip_text(c.cast("string"))
    return F.when(t.rlike(ISO_DATE_PATTERN), F.substring(t, 1, 10).try_cast("date"))


def day_name(col: Column | str) -> Column:
    """Full English day name (Monday ... Sunday)."""
    return F.date_format(_col(col), "EEEE")


def month_name(col: Column | str) -> Column:
    """Full English month name (January ... December)."""
    return F.date_format(_col(col), "MMMM")


def is_weekend(col: Column | str) -> Column:
    """True on Saturday and Sunday (weekday: Monday 0 ... Sunday 6)."""
    return F.weekday(_col(col)) >= 5


def season_label(year: Column | str) -> Column:
    """Season label of a starting year: 2023 gives '2023/24', 1999 '1999/00'."""
    y = _col(year)
    return F.concat(
        y.cast("string"), F.lit("/"), F.lpad(((y + 1) % 100).cast("string"), 2, "0")
    )
