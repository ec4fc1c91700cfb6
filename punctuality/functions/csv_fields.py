"""CSV text as Spark column expressions.

A line is split into fields with one linear regular-expression scan, all on
the JVM: a field is either a double-quoted string (which may hold commas and
doubled quotes) or a run of characters up to the next comma. The line gets a
leading comma so that every field, including an empty first one, is matched
as "comma followed by field" and no match is ever empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One field after its leading comma: a quoted string or an unquoted run. The
# possessive ``*+`` keeps no way back, so a field of any length needs no stack.
FIELD_PATTERN = r',("(?:[^"]|"")*+"|[^,]*)'


def raw_fields(line: Column) -> Column:
    """array<string> of the fields of ``line``, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Drop surrounding double quotes and undouble inner quotes; empty gives null."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - F.lit(2)), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(field)
    return F.when(F.length(value) > 0, value)


def fields(line: Column) -> Column:
    """array<string> of unquoted field values; empty fields are null."""
    return F.transform(raw_fields(line), unquote)


def header_names(line: Column) -> Column:
    """Header line as an array of names, double quotes removed."""
    return F.transform(raw_fields(line), lambda f: F.regexp_replace(f, '"', ""))


def typed_value(text: Column, dtype: T.DataType) -> Column:
    """Parse one field into ``dtype``; null when the text cannot be parsed.

    Dates are ``yyyy-MM-dd``; numbers may carry decimals (``12.00``); integer
    columns take the number's integer value; strings are kept as written.
    """
    if isinstance(dtype, T.StringType):
        return text
    number = text.try_cast("double")
    if isinstance(dtype, T.DoubleType):
        return number
    if isinstance(dtype, T.IntegerType):
        return number.try_cast("int")
    if isinstance(dtype, T.LongType):
        return number.try_cast("long")
    if isinstance(dtype, T.DateType):
        return F.try_to_date(text, "yyyy-MM-dd")
    raise TypeError(f"unsupported column type {dtype}")


def number_text(text: Column) -> Column:
    """A number written as text without decimals (``123.00`` gives ``123``)."""
    return text.try_cast("double").try_cast("long").cast("string")
