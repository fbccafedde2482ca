"""Date handling for dates typed by users as text.

Source systems store many dates as free text (``2024/03/05``, ``2024-03-05 10:11``,
``----/--/--``).  The reload keeps the first ten characters after turning slashes into
dashes; a value is a date only when those ten characters are a real calendar date in
``yyyy-MM-dd`` form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly ten characters: four digits, dash, two digits, dash, two digits.
_ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_text_prefix(c: str | Column) -> Column:
    """First ten characters after replacing every ``/`` by ``-``."""
    return F.substring(F.translate(_col(c), "/", "-"), 1, 10)


def parse_date_text(c: str | Column) -> Column:
    """DATE from typed text, or NULL when the text is not a calendar date.

    ``'2024/03/05 10:11'`` gives 2024-03-05; ``'2024/3/5'``, ``'2024-02-30'`` and
    ``'----/--/--'`` give NULL.  Never raises, whatever the ANSI setting.
    """
    prefix = date_text_prefix(c)
    return F.when(prefix.rlike(_ISO_DATE_SHAPE), F.try_to_date(prefix, "yyyy-MM-dd"))


def is_bad_date_text(c: str | Column) -> Column:
    """True for non-empty text that is not a date (the values a load would lose)."""
    col = _col(c)
    return col.isNotNull() & (col != "") & parse_date_text(col).isNull()


def normalize_date_text(c: str | Column) -> Column:
    """Text clean-up the reload applies to date-like text columns.

    In this order: every ``/`` becomes ``-``; the first ten characters are kept; every
    ``--`` is deleted left to right without overlap.  NULL stays NULL.
    """
    return F.replace(date_text_prefix(c), F.lit("--"), F.lit(""))


def truncate_to_date(c: str | Column) -> Column:
    """DATE of a timestamp or date-like value by its first ten characters."""
    return parse_date_text(_col(c).cast("string"))


def is_date_column_name(name: str) -> bool:
    """Columns the reload treats as dates: ``*_date``, ``*_when`` and ``suggested_next_au``."""
    lower = name.lower()
    return lower.endswith("_date") or lower.endswith("_when") or lower == "suggested_next_au"


def first_of_month(c: str | Column) -> Column:
    return F.trunc(_col(c), "month")
