"""Conforming source rows to a warehouse target schema, as the hourly reload does.

Target columns are emitted in target order, bound to source columns by case-insensitive
name; source-only columns are dropped.  Per target type:

* BOOLEAN - integer flags: NULL and 0 false, any other value true.
* integers and decimals - NULL becomes 0 (floating point keeps NULL).
* DATE - date text (first ten characters after ``/`` -> ``-``) or a timestamp's date;
  text that is not a date becomes NULL.
* STRING - unchanged, except that CJK ideographs are removed from the listed columns;
  binary and missing sources become ``''``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlake.functions.dates import is_date_column_name, parse_date_text, truncate_to_date
from auditlake.functions.flags import (
    flag_to_boolean,
    is_integral,
    is_numeric_target,
    text_flag_to_boolean,
    zero_if_null,
)
from auditlake.functions.text import CJK_TEXT_COLUMNS, strip_cjk


def conform_column(source: T.StructField | None, target: T.StructField, strip_cjk_text: bool = False) -> Column:
    t = target.dataType
    if source is None or isinstance(source.dataType, T.BinaryType):
        if isinstance(t, T.StringType):
            return F.lit("")
        src = F.lit(None).cast(t)
    else:
        src = F.col(f"`{source.name}`")
    s_type = None if source is None else source.dataType
    if isinstance(t, T.BooleanType):
        if isinstance(s_type, T.BooleanType):
            return F.coalesce(src, F.lit(False))
        if isinstance(s_type, T.StringType):
            return text_flag_to_boolean(src)
        return flag_to_boolean(src)
    if isinstance(t, T.DateType):
        if isinstance(s_type, T.StringType):
            return parse_date_text(src)
        if isinstance(s_type, (T.TimestampType, T.TimestampNTZType)):
            return truncate_to_date(src)
        return src.cast(t)
    if is_numeric_target(t):
        return zero_if_null(src.cast(t), t)
    if isinstance(t, T.StringType):
        out = src.cast(t)
        return strip_cjk(out) if strip_cjk_text else out
    return src.cast(t)


def conform_to_target(df: DataFrame, target: T.StructType, cjk_columns=CJK_TEXT_COLUMNS) -> DataFrame:
    """Rows of ``df`` in the shape of ``target``; see the module notes for the rules."""
    by_name = {f.name.lower(): f for f in df.schema.fields}
    cjk = {c.lower() for c in cjk_columns}
    return df.select(
        *[
            conform_column(by_name.get(f.name.lower()), f, f.name.lower() in cjk).alias(f.name)
            for f in target.fields
        ]
    )


def reload_target(source: T.StructType) -> T.StructType:
    """Warehouse target the reload derives from a source schema.

    ``is_*`` small integers become BOOLEAN, date-named text becomes DATE, binary becomes
    STRING; everything else keeps its type.
    """
    fields = []
    for f in source.fields:
        t = f.dataType
        name = f.name.lower()
        if isinstance(t, T.ShortType) and name.startswith("is_"):
            t = T.BooleanType()
        elif isinstance(t, T.StringType) and is_date_column_name(name):
            t = T.DateType()
        elif isinstance(t, T.BinaryType):
            t = T.StringType()
        fields.append(T.StructField(f.name, t, True))
    return T.StructType(fields)


def target_class(name: str, data_type: T.DataType | None) -> str:
    """How the reload treats a target column: boolean, date, numeric or other."""
    lower = name.lower()
    if lower.startswith("is_"):
        return "boolean"
    if is_date_column_name(lower):
        return "date"
    if data_type is not None and is_integral(data_type):
        return "numeric"
    return "other"
