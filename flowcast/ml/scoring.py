"""Batch scoring, JSON request scoring and recursive multi-step forecasting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, row_number, when

from flowcast.functions.columns import number_sql
from flowcast.functions.json_text import format_response_json
from flowcast.ml.bundle import BinnedModel, ModelBundle
from flowcast.operators.frames import add_columns_without_inlining
from flowcast.operators.requests import (
    check_requests,
    build_error_message,
    export_json_records,
)
from flowcast.schema import LAG_FEATURES, LAGS
from flowcast.workspace import materialize

# Models scored in Python need one worker per forecast step in a task, so cap the steps per stage.
PYTHON_STEPS_PER_STAGE = 3

_LAG_BY_FEATURE = dict(zip(LAG_FEATURES, LAGS, strict=True))


def score_table(df: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Add `raw_prediction` and `flow_pred` to every row, including rows with null features."""
    missing_features = [name for name in bundle.space.names if name not in df.columns]
    if missing_features:
        raise ValueError(f"The table lacks the model's features {missing_features}")
    return bundle.predict(df)


def score_records(
    requests: DataFrame,
    bundle: ModelBundle,
    json_col: str = "body",
    unshift: bool = True,
) -> DataFrame:
    """Score a batch or stream of JSON requests. Invalid requests never fail the job.

    Adds `status` and `feature` from `check_requests`, `raw_prediction` and `flow_pred` for valid
    requests, `error` for invalid ones, and the JSON `response`. The response contains the predicted
    flow or, with `unshift=False`, the raw model output including the target offset.
    """
    features = bundle.space.names
    validated = check_requests(requests, json_col, features)
    scored = bundle.predict(
        validated, [f"feature_values[{i}]" for i in range(len(features))]
    )
    is_valid = col("status") == "ok"
    results = scored.drop("feature_values").withColumns(
        {
            "raw_prediction": when(is_valid, col("raw_prediction")),
            "flow_pred": when(is_valid, col("flow_pred")),
            "error": build_error_message(col("status"), col("feature")),
        }
    )
    prediction = col("flow_pred" if unshift else "raw_prediction")
    return results.withColumn(
        "response", format_response_json(prediction, col("error"))
    )


def compare_scoring_paths(
    df: DataFrame, bundle: ModelBundle, tolerance: float = 1e-9
) -> DataFrame:
    """Compare table and JSON request predictions; `agree` flags matches within `tolerance`."""
    exported = export_json_records(score_table(df, bundle), bundle.space.names)
    requests = exported.selectExpr(
        "station", "date", "flow", "flow_pred AS table_pred", "record"
    )
    difference = F.abs(col("table_pred") - col("flow_pred"))
    return score_records(requests, bundle, "record").select(
        lit(bundle.name).alias("model"),
        "station",
        "date",
        "flow",
        "table_pred",
        col("flow_pred").alias("request_pred"),
        coalesce(difference <= tolerance, lit(False)).alias("agree"),
    )


def forecast_ahead(df: DataFrame, bundle: ModelBundle, horizon: int = 12) -> DataFrame:
    """Recursively forecast each station's first `horizon` rows, using predictions as lag features.

    Only lags from before the first row keep their observed value. Each station's steps are
    collected into one row to avoid a shuffle between steps.
    """
    step = row_number().over(Window.partitionBy("station").orderBy("date", "row_no"))
    inputs_sql = f"array({', '.join(map(number_sql, bundle.space.names))}) AS inputs"
    step_struct_sql = (
        f"struct(step, date, flow, {', '.join(LAG_FEATURES)}, {inputs_sql})"
    )
    stations = (
        df.withColumn("step", step)
        .filter(col("step") <= horizon)
        .groupBy("station")
        .agg(expr(f"sort_array(collect_list({step_struct_sql})) AS steps"))
        .selectExpr("*", "CAST(array() AS array<double>) AS predicted")
    )
    for step_idx in range(horizon):
        if (
            isinstance(bundle.model, BinnedModel)
            and step_idx
            and step_idx % PYTHON_STEPS_PER_STAGE == 0
        ):
            stations = materialize(stations)
        feature_exprs = [
            _build_step_feature_sql(name, i, step_idx)
            for i, name in enumerate(bundle.space.names)
        ]
        scored = bundle.predict(stations, feature_exprs).withColumnRenamed(
            "predicted", "earlier"
        )
        extended = add_columns_without_inlining(
            scored, predicted=expr("concat(earlier, array(flow_pred))")
        )
        stations = extended.select("station", "steps", "predicted")
    lag_exprs = [
        f"if(step > {lag}, get(predicted, step - {lag} - 1), {name}) AS {name}"
        for name, lag in _LAG_BY_FEATURE.items()
    ]
    return stations.selectExpr("station", "predicted", "inline(steps)").selectExpr(
        "station",
        "step",
        "date",
        "flow",
        *lag_exprs,
        "predicted[step - 1] AS flow_pred",
    )


def _build_step_feature_sql(feature: str, feature_idx: int, step_idx: int) -> str:
    """Return the SQL expression for a feature at the zero-based forecast step `step_idx`."""
    if feature in _LAG_BY_FEATURE and _LAG_BY_FEATURE[feature] <= step_idx:
        return f"predicted[{step_idx - _LAG_BY_FEATURE[feature]}]"
    return f"get(steps, {step_idx}).inputs[{feature_idx}]"
