"""Numeric and key expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, StringType

from touchline.functions.text import strip_text


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(col: Column | str) -> Column:
    """Treat a floating NaN as missing."""
    c = _col(col)
    return F.when(~F.isnan(c), c)


def id_text(col: Column | str, data_type: DataType | None = None) -> Column:
    """Render a key as canonical text: integral numbers as decimal digits
    (631, 631.0 and '631.0' all give '631'); other text trimmed; null stays
    null.

    ``data_type`` is the column's type when known; integer columns are
    simply cast, which keeps the expression trivial for Catalyst.
    """
    c = _col(col)
    if data_type is not None and not isinstance(
        data_type, (StringType, DoubleType, FloatType)
    ):
        return c.cast("string")
    if isinstance(data_type, (DoubleType, FloatType)):
        whole = F.when(~F.isnan(c) & (c == F.floor(c)), c.try_cast("long"))
        return F.coalesce(whole.cast("string"), c.cast("string"))
    t = strip_text(c.cast("string"))
    return F.when(t.rlike(r"^-?[0-9]+\.0+$"), F.regexp_extract(t, r"^(-?[0-9]+)\.", 1)).otherwise(t)


def _parsed_double(c: Column) -> Column:
    """Text as a double. Spark's cast also takes a type suffix, as in ``5d``,
    which is no number in data."""
    return F.when(~c.cast("string").rlike(r"[0-9.][dDfF]\s*$"), c.try_cast("double"))


def lenient_double(col: Column | str, data_type: DataType | None = None) -> Column:
    """Parse a number as double; bad text and NaN give null (kept, never zero)."""
    c = _col(col)
    if isinstance(data_type, IntegralType):
        return c.cast("double")
    if isinstance(data_type, (DoubleType, FloatType)):
        return nan_to_null(c.cast("double"))
    return nan_to_null(_parsed_double(c))


def lenient_long(col: Column | str) -> Column:
    """Parse a number and truncate it toward zero ('2.0' gives 2, '-2.7'
    gives -2); bad text gives null."""
    c = _col(col)
    return F.coalesce(c.try_cast("long"), _parsed_double(c).try_cast("long"))


def zero_filled_long(col: Column | str, data_type: DataType | None = None) -> Column:
    """Count as a long: parsed and truncated toward zero, null becomes 0,
    negative values are kept. With an integer ``data_type`` no parsing is
    needed."""
    if isinstance(data_type, IntegralType):
        return F.coalesce(_col(col).cast("long"), F.lit(0).cast("long"))
    return F.coalesce(lenient_long(col), F.lit(0).cast("long"))
