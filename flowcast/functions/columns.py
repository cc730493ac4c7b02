"""Helpers for column names and missing values."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DoubleType, FloatType, StructField


def quoted(name: str) -> str:
    """Quote a SQL identifier. Names derived from data may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column by its literal name."""
    return col(quoted(name))


def normalize_column_name(name: str) -> str:
    """Lowercase `name` and replace each space with an underscore, without trimming."""
    return name.lower().replace(" ", "_")


def number_sql(name: str, missing: str = "NULL") -> str:
    """Build a SQL expression that casts a column to double.

    True maps to 1 and false to 0. Null, NaN and infinity are replaced with `missing`.
    """
    cast_sql = f"double({quoted(name)})"
    return f"if(abs({cast_sql}) < double('inf'), {cast_sql}, {missing})"


def nan_to_null(field: StructField) -> Column:
    """Replace NaN with null so that missing values have a single representation."""
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return expr(f"nanvl({quoted(field.name)}, NULL)")
    return column(field.name)
