"""Column expressions for parsing CSV text.

`from_csv` requires a fixed schema for all rows. These expressions support files with differing
headers.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import BooleanType, DataType, FractionalType, IntegralType

# Field values that are parsed as null.
NULL_VALUES = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

# Quoting applies only at the start of a field. Possessive quantifiers keep matching linear.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?![\r\n]|\z){_FIELD}(?:,{_FIELD})*+"

_INTEGER = r"\A[+-]?\d+\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def split_csv_records(content: Column) -> Column:
    """Split file content into CSV records, including the header.

    Empty lines are skipped, and quoted fields may span lines.
    """
    without_bom = ltrim(content, lit("\N{BYTE ORDER MARK}"))
    return regexp_extract_all(without_bom, lit(_RECORD), 0)


def split_csv_fields(record: Column) -> Column:
    """Split a CSV record into fields and unquote them."""
    raw = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), transform(raw, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(rf"\A{_QUOTED}\z"), unquoted).otherwise(field)


def parse_csv_value(field: Column, data_type: DataType) -> Column:
    """Cast a CSV field to `data_type`.

    Null markers and invalid values, such as `T` for trace precipitation, become null.
    """
    if isinstance(data_type, (IntegralType, FractionalType)):
        pattern = _INTEGER if isinstance(data_type, IntegralType) else _DECIMAL
        return when(field.rlike(pattern), field.try_cast(data_type))
    if isinstance(data_type, BooleanType):
        return when(lower(field).isin("true", "false"), field.try_cast(data_type))
    return when(~field.isin(*NULL_VALUES), field.try_cast(data_type))
