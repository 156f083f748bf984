"""Parse delivered listing text into typed values.

Listing files arrive as text. Files differ in how they print the same value:
dates as ``2021-03-11`` or ``11/03/2021``, flags as ``t``/``true``, integers
as ``4`` or ``4.0`` and gaps as blank or ``NaN``. These helpers turn such text
into typed Columns with built-in expressions only, so the parsing stays inside
whole-stage code generation. Anything that does not parse becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Surrounding white space of a non-text value is ignored: space, tab, line
# feed, carriage return, form feed and vertical tab.
_WHITE_SPACE = " \t\n\r\f\u000b"
# The two accepted date spellings.
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_DMY_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"
# Integer text; a zero fraction such as ``4.0`` is accepted too.
_INTEGER = r"^[+-]?\d+(\.0+)?$"
# Flag spellings, compared in lower case.
_TRUE_WORDS = ("t", "true")
_FALSE_WORDS = ("f", "false")


def strip_edges(col: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(col, F.lit(_WHITE_SPACE))


def empty_to_null(col: Column) -> Column:
    """Text kept as given, except that empty text becomes null."""
    return F.when(col != "", col)


def parse_date(col: Column) -> Column:
    """``yyyy-MM-dd`` or ``d/M/yyyy``; other text and impossible dates give null."""
    text = strip_edges(col)
    return F.coalesce(
        F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd")),
        F.when(text.rlike(_DMY_DATE), F.try_to_date(text, "d/M/yyyy")),
    )


def parse_bool(col: Column) -> Column:
    """``t``/``true`` and ``f``/``false`` in any case; anything else is null."""
    word = F.lower(strip_edges(col))
    return F.when(word.isin(*_TRUE_WORDS), F.lit(True)).when(
        word.isin(*_FALSE_WORDS), F.lit(False)
    )


def parse_integer(col: Column, sql_type: str = "int") -> Column:
    """Integer text (``4`` or ``4.0``) as ``sql_type``; overflow gives null."""
    text = strip_edges(col)
    # Once the text matches, everything before a point is the integer.
    digits = F.substring_index(text, ".", 1)
    return F.when(text.rlike(_INTEGER), digits.try_cast(sql_type))


def parse_decimal(col: Column, precision: int, scale: int) -> Column:
    """Decimal text rounded half up to ``scale``; ``NaN`` and overflow give null."""
    return strip_edges(col).try_cast(f"decimal({precision},{scale})")


def integral(df_type: T.DataType, col: Column, sql_type: str = "bigint") -> Column:
    """An id column that may arrive typed (from Parquet) or as text (from CSV)."""
    if isinstance(df_type, T.IntegralType):
        return col.cast(sql_type)
    if isinstance(df_type, (T.DecimalType, T.DoubleType, T.FloatType)):
        return col.try_cast(sql_type)
    return parse_integer(col, sql_type)


def decimal_of(df_type: T.DataType, col: Column, precision: int, scale: int) -> Column:
    """A decimal column that may arrive typed or as text, rounded half up."""
    if isinstance(df_type, T.StringType):
        return parse_decimal(col, precision, scale)
    return col.try_cast(f"decimal({precision},{scale})")


def area_code(col: Column) -> Column:
    """Census area key ``LGA10050`` as the integer code ``10050``; other forms give null."""
    text = strip_edges(col.cast("string"))
    return F.when(
        text.rlike(r"^LGA\d+$"), F.regexp_extract(text, r"^LGA(\d+)$", 1).try_cast("bigint")
    )
