"""Parse JSON cell text into a declared type. Invalid values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, from_json, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from pagelake.functions.dates import parse_date

_JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"
# Small enough to round to zero at any decimal scale.
_UNDERFLOW_THRESHOLD = 1e-40


def parse_cell(text: Column, data_type: DataType) -> Column:
    """Convert a cell to `data_type`. Numbers may be quoted, but must use unpadded JSON syntax."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, NumericType):
        return when(text.rlike(_JSON_NUMBER_PATTERN), _parse_number(text, data_type))
    if isinstance(data_type, BooleanType):
        return when(text.isin("true", "1"), True).when(text.isin("false", "0"), False)
    if isinstance(data_type, DateType):
        return parse_date(text)
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return from_json(text, data_type)
    return text.try_cast(data_type)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values, which JSON cannot represent, with null."""
    return when(F.abs(number) < float("inf"), number)


def _parse_number(text: Column, data_type: NumericType) -> Column:
    if isinstance(data_type, DecimalType):
        # Rescaling a number with a very large negative exponent would exhaust memory.
        is_underflow = F.abs(text.try_cast("double")) < _UNDERFLOW_THRESHOLD
        return when(is_underflow, "0").otherwise(text).try_cast(data_type)
    if isinstance(data_type, IntegralType):
        as_decimal = _parse_number(text, DecimalType(38, 19))
        as_integer = when(
            as_decimal == floor(as_decimal), as_decimal.try_cast(data_type)
        )
        return coalesce(text.try_cast(data_type), as_integer)
    return text.try_cast(data_type)
