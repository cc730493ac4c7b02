"""Profile and enforce data completeness. Both null and NaN count as missing."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, map_from_arrays

from flowcast.functions.columns import nan_to_null
from flowcast.operators.frames import project_columns


@dataclass(frozen=True)
class CompletenessProfile:
    """A table's row count and the missing-value count of each incomplete column."""

    row_count: int
    missing: dict[str, int]


class IncompleteTableError(ValueError):
    """Raised when required columns contain missing values."""

    def __init__(self, profile: CompletenessProfile):
        columns = ", ".join(
            f"{name} ({count})" for name, count in profile.missing.items()
        )
        super().__init__(f"Missing values among {profile.row_count} rows: {columns}")
        self.found = profile


def null_profile(df: DataFrame) -> DataFrame:
    """Return `column_name`, `row_count` and `missing` for each column, using a single scan."""
    non_null_counts = array(*[F.count(nan_to_null(field)) for field in df.schema])
    totals = df.agg(F.count("*").alias("row_count"), non_null_counts.alias("present"))
    counts_by_col = map_from_arrays(lit(df.columns), "present")
    return totals.select(
        explode(counts_by_col).alias("column_name", "filled"), "row_count"
    ).select(
        "column_name", "row_count", (col("row_count") - col("filled")).alias("missing")
    )


def profile_completeness(
    df: DataFrame, cols: Sequence[str] | None = None
) -> CompletenessProfile:
    """Collect the null profile of `cols` (all by default), with columns in code point order."""
    if cols is not None and not cols:
        return CompletenessProfile(df.count(), {})
    profile = sorted(null_profile(project_columns(df, cols)).collect())
    missing = {row.column_name: row.missing for row in profile if row.missing}
    return CompletenessProfile(profile[0].row_count, missing)


def assert_complete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Return `df` unchanged, or raise `IncompleteTableError` listing the incomplete columns."""
    profile = profile_completeness(df, cols)
    if profile.missing:
        raise IncompleteTableError(profile)
    return df


def drop_incomplete_columns(
    df: DataFrame, cols: Sequence[str] | None = None
) -> DataFrame:
    """Drop the columns in `cols` (all by default) that contain any missing values."""
    return project_columns(df, drop=list(profile_completeness(df, cols).missing))
