"""Impute missing values and assemble feature columns into numeric vectors for MLlib."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flowcast.functions.columns import number_sql
from flowcast.operators.profiles import compute_feature_ranges


@dataclass(frozen=True)
class FeatureSpace:
    """A model's ordered feature names and the fill value used to impute each feature.

    Station and zip are treated as numeric, and booleans become 1 or 0. No scaling is applied.
    """

    names: tuple[str, ...]
    fill_values: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "FeatureSpace":
        """Compute each feature's mean over `df` to use as its fill value."""
        return cls.from_ranges(compute_feature_ranges(df, features).collect(), features)

    @classmethod
    def from_ranges(
        cls, ranges: Sequence[Row], features: Sequence[str], digits: int = 17
    ) -> "FeatureSpace":
        """Build a feature space from the output of `compute_feature_ranges`.

        Each fill value is the mean rounded to `digits` significant digits, or 0 for a feature with
        no values. Means are clamped to the observed range. Otherwise rounding could make a constant
        feature's imputed values differ from its observed value, and a tree could split on that.
        """
        means = {
            stats.feature: min(
                max(float(f"{stats.mean:.{digits}g}"), stats.lowest), stats.highest
            )
            for stats in ranges
            if stats.value_count
        }
        return cls(tuple(features), tuple(means.get(name, 0.0) for name in features))

    def values(self, feature_exprs: Sequence[str] | None = None) -> Column:
        """Return an imputed array of doubles from the feature columns or given SQL expressions."""
        pairs = zip(feature_exprs or self.names, self.fill_values, strict=True)
        # One check per column instead of two keeps the generated scan code small enough to JIT.
        impute_sql = "coalesce({}, {})".format if feature_exprs else number_sql
        imputed_exprs = [
            impute_sql(expr, f"{fill_value!r}D") for expr, fill_value in pairs
        ]
        return F.expr(f"array({', '.join(imputed_exprs)})")

    def vector(self, feature_exprs: Sequence[str] | None = None) -> Column:
        """Return `values` as an MLlib `features` vector column.

        The size is set in the column metadata so that MLlib does not run a job to infer it.
        """
        metadata = {"ml_attr": {"num_attrs": len(self.names)}}
        return array_to_vector(self.values(feature_exprs)).alias(
            "features", metadata=metadata
        )

    def was_missing(self) -> Column:
        """Return a boolean array indicating which entries of `values` were imputed."""
        return F.expr(
            f"array({', '.join(f'isnull({number_sql(n)})' for n in self.names)})"
        )


def assemble_features(df: DataFrame, space: FeatureSpace) -> DataFrame:
    """Return `label`, `features` and `was_missing` per station-hour, for use by any regressor."""
    return df.select(
        "station",
        "date",
        col("flow").cast("double").alias("label"),
        space.values().alias("features"),
        space.was_missing().alias("was_missing"),
    )
