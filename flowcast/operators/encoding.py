"""One-hot encoding for categorical columns."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from flowcast.functions.columns import column, quoted
from flowcast.operators.frames import get_distinct_values
from flowcast.schema import EVENTS


def find_categories(df: DataFrame, col: str) -> list[str]:
    """Collect the distinct non-null values to encode as columns, sorted by code point."""
    return sorted(value for (value,) in get_distinct_values(df, col).collect())


def build_indicator_names(col: str, categories: Sequence[str]) -> dict[str, str]:
    """Map each category to a column name `<col>_<value>`, preserving order.

    Spark column names are case-insensitive, so if two collide (`Hail` and `hail`) the later gets a
    numeric suffix. Standard event names are reserved for their exact spelling. Control characters,
    which would break a CSV header, are replaced with underscores.
    """
    names = {}
    used_names = {_fold_case(f"{col}_{event}") for event in EVENTS}
    for value in categories:
        name = base_name = f"{col}_" + re.sub(r"[\x00-\x1f]", "_", value)
        suffix = 1
        while value not in EVENTS and _fold_case(name) in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(_fold_case(name))
        names[value] = name
    return names


def _fold_case(name: str) -> str:
    return name.upper().casefold()


def one_hot_encode(
    df: DataFrame, col: str = "events", categories: Sequence[str] | None = None
) -> DataFrame:
    """Replace `col` with one boolean column per category, using exact matching.

    If `categories` is omitted, inferring them triggers a Spark job. Values not in `categories` are
    false in every indicator column.
    """
    if categories is None:
        categories = find_categories(df, col)
    names = build_indicator_names(col, categories)
    indicators = [
        column(col).eqNullSafe(value).alias(name) for value, name in names.items()
    ]
    return df.select("*", *indicators).drop(col)


def build_indicator_array(col: str, categories: Sequence[str]) -> Column:
    """Combine the columns from `one_hot_encode` into one array, in the order of `categories`."""
    names = ", ".join(map(quoted, build_indicator_names(col, categories).values()))
    return expr(f"CAST(array({names}) AS array<boolean>)")
