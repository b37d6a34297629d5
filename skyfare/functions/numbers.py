"""Number parsing for survey text columns.

Survey extracts carry numbers as text: passenger counts such as ``"1.00"`` or
``" 1"``, miles such as ``"2475.00"`` or ``"2475"``, and fare factors such as
``"0.1451"``.  Spark 4 runs in ANSI mode, where a plain ``CAST`` of bad text
raises an error; these helpers use ``try_cast`` so that a value which is not a
number becomes NULL and its row stays.

Each helper looks at the column's current type: a column that already has the
target type is passed through untouched, which keeps comparisons on it
eligible for Parquet filter pushdown.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHITE_SPACE = " \t\n\v\f\r"
#: Digits with an optional sign, point and exponent; a cast alone would also take "1d" and "NaN".
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def number_text(col: Column) -> Column:
    """Text of a number with surrounding white space removed."""
    return F.btrim(col.cast("string"), F.lit(WHITE_SPACE))


def to_double(col: Column, source_type: T.DataType | None = None) -> Column:
    """Read a column as a double; text that is not a number becomes NULL."""
    if isinstance(source_type, T.DoubleType):
        return col
    if isinstance(source_type, T.NumericType):
        return col.cast("double")
    text = number_text(col)
    return F.when(text.rlike(NUMBER), text).try_cast("double")


def to_integral(col: Column, type_name: str, source_type: T.DataType | None = None) -> Column:
    """Read a column as an integer type (``int`` or ``bigint``).

    Identifiers and small codes are read straight from their text: ``"12"``
    gives 12 while ``"1.5"`` or ``"x"`` give NULL.
    """
    target = T.IntegerType() if type_name == "int" else T.LongType()
    if source_type is not None and source_type == target:
        return col
    if isinstance(source_type, T.IntegralType):
        return col.try_cast(type_name)
    return number_text(col).try_cast(type_name)


def to_count(col: Column, source_type: T.DataType | None = None) -> Column:
    """Read a count such as passengers, truncating toward zero.

    ``"1.00"`` and ``" 1"`` give 1, ``"2.9"`` gives 2, and empty or
    non-numeric text gives NULL.  The text goes through a double first, since
    a direct integer cast rejects a decimal point.
    """
    if isinstance(source_type, T.IntegerType):
        return col
    return to_double(col, source_type).try_cast("int")


# Money is snapped to this many decimals before rounding to cents.  A fare is
# a four-decimal rate times a two-decimal distance, so its exact value has at
# most six decimals; a double such as 343.78499999999997 stands for 343.785 and
# must round as a half cent, not as a value just below it.
MONEY_SNAP = "decimal(38,8)"


def money_round_half_up(col: Column) -> Column:
    """Round to cents, halves away from zero (segment mean fares)."""
    return F.round(col.try_cast(MONEY_SNAP), 2).cast("double")


def money_round_half_even(col: Column) -> Column:
    """Round to cents, halves to the even cent (quoted prices)."""
    return F.bround(col.try_cast(MONEY_SNAP), 2).cast("double")
