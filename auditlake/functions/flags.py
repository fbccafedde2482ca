"""Flag and number coercions of the reload."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Text accepted as a numeric flag: an optional sign and digits with an optional fraction.
NUMERIC_TEXT = r"^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*\z"


def flag_to_boolean(c: str | Column) -> Column:
    """Integer flag to BOOLEAN: NULL and 0 are false, any other integer is true.

    Fractions are truncated first, so 0.5 is false and -1 is true.
    """
    return F.coalesce(_col(c).cast("double").cast("long") != 0, F.lit(False))


def text_flag_to_boolean(c: str | Column) -> Column:
    """``flag_to_boolean`` for flags stored as text; text that is not a number (such as
    ``'true'``) fails the job instead of silently becoming false."""
    col = _col(c)
    checked = F.when(col.isNull() | col.rlike(NUMERIC_TEXT), col).otherwise(
        F.raise_error(F.concat(F.lit("flag text is not a number: "), col))
    )
    return flag_to_boolean(checked)


def zero_if_null(c: str | Column, data_type: T.DataType) -> Column:
    """NULL becomes 0 of the column's own type."""
    return F.coalesce(_col(c), F.lit(0).cast(data_type))


def is_integral(data_type: T.DataType) -> bool:
    return isinstance(data_type, INTEGRAL_TYPES)


def is_numeric_target(data_type: T.DataType) -> bool:
    """Types whose NULLs the reload fills with 0: integers and decimals, not floats."""
    return isinstance(data_type, INTEGRAL_TYPES + (T.DecimalType,))


def is_open_flag(c: str | Column) -> Column:
    """An open finding or active row: the flag is neither NULL nor 0."""
    col = _col(c)
    return col.isNotNull() & (col != 0)
