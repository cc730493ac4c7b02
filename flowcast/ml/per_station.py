"""Per-station ridge regression models for stations with enough history.

A station's flow is modelled as an intercept for each hour of a working day and of a weekend day,
plus a weight for each lag feature. Sums of cross products are sufficient statistics for this model.
Spark pre-aggregates them, so the solver receives at most 48 rows per station regardless of skew.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    lit,
    pandas_udf,
    sort_array,
    struct,
    when,
)

from flowcast.ml.bundle import ModelBundle
from flowcast.schema import LAG_FEATURES
from flowcast.workspace import materialize

MIN_STATION_ROWS = 100

# Ridge penalties. An intercept with one observation shrinks by half, and one with none is 0.
LEVEL_PENALTY = 1.0
LAG_WEIGHT_PENALTY = 100.0

_SLOT_COUNT = 48
_SLOT_SQL = "hour + 24 * int(is_weekend)"
_LAG_EXPRS = [f"coalesce({name}, 0D)" for name in LAG_FEATURES]


def fit_station_models(
    history: DataFrame, min_rows: int = MIN_STATION_ROWS
) -> DataFrame:
    """Fit a model for each station with at least `min_rows` rows of history.

    Returns one row per station with `station_history_rows` and `coefficients` (the 48 intercepts
    followed by the lag weights, or null below `min_rows`). The result is materialized so that Spark
    can broadcast it based on its actual size or apply skew join optimization.
    """
    terms = ["1D", *_LAG_EXPRS, "flow"]
    products_sql = ", ".join(
        f"sum({left} * {right})" for left in terms for right in terms
    )
    slot_stats = history.groupBy("station", expr(_SLOT_SQL).alias("slot")).agg(
        count("*").alias("rows"), expr(f"array({products_sql}) AS products")
    )
    station_stats = slot_stats.groupBy("station").agg(
        F.sum("rows").alias("station_history_rows"),
        sort_array(collect_list(struct("slot", "products"))).alias("sums"),
    )

    @pandas_udf("array<double>")
    def solve_ridge(slot_lists: pd.Series, product_lists: pd.Series) -> pd.Series:
        penalties = [LEVEL_PENALTY] * _SLOT_COUNT + [LAG_WEIGHT_PENALTY] * len(
            _LAG_EXPRS
        )
        solutions = []
        for station_slots, station_products in zip(
            slot_lists, product_lists, strict=True
        ):
            # Build the normal equations, with flow as the last row and column.
            equations = np.diag([*penalties, 0.0])
            blocks = np.reshape(station_products, (-1, len(terms), len(terms)))
            for slot, block in zip(station_slots, blocks, strict=True):
                indices = [slot, *range(_SLOT_COUNT, len(equations))]
                equations[np.ix_(indices, indices)] += block
            solutions.append(np.linalg.solve(equations[:-1, :-1], equations[:-1, -1]))
        return pd.Series(solutions, dtype=object)

    coefficients = solve_ridge(col("sums.slot"), flatten("sums.products"))
    has_enough_rows = col("station_history_rows") >= min_rows
    fitted = station_stats.withColumn(
        "coefficients", when(has_enough_rows, coefficients)
    )
    return materialize(fitted.drop("sums"))


def score_by_station(
    df: DataFrame, models: DataFrame, shared_model: ModelBundle
) -> DataFrame:
    """Add `flow_pred` from each station's model, falling back to `shared_model`.

    The `scope` column records which model was used.
    """
    lag_terms = [
        f"coefficients[{_SLOT_COUNT + i}] * {lag}" for i, lag in enumerate(_LAG_EXPRS)
    ]
    station_prediction = expr(" + ".join([f"coefficients[{_SLOT_SQL}]", *lag_terms]))
    scored = shared_model.predict(df).join(models, "station", "left")
    return scored.withColumns(
        {
            "station_history_rows": coalesce("station_history_rows", lit(0)),
            "scope": expr("if(coefficients IS NULL, 'shared', 'station')"),
            "flow_pred": coalesce(station_prediction, "flow_pred"),
        }
    ).drop("coefficients", "raw_prediction")
