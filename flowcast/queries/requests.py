"""Queries for validating and scoring requests, and for generating them from feature rows."""

from pyspark.sql import DataFrame, SparkSession

from flowcast.concurrency import run_concurrently
from flowcast.ml import scoring
from flowcast.ml.bundle import ModelBundle, load_model, save_model
from flowcast.ml.candidates import compact_candidates
from flowcast.ml.training import train_and_select
from flowcast.operators import profiles, requests
from flowcast.operators.features import get_training_feature_names
from flowcast.operators.frames import (
    sanitize_column_names,
    ensure_parallelism,
    union_all,
)
from flowcast.operators.splits import (
    filter_before,
    filter_to_period,
    materialize_by_time,
)
from flowcast.operators.weather import clean_weather
from flowcast.queries.features import feature_rows
from flowcast.queries.flows import hourly_net_flow
from flowcast.queries.models import save_compact_model, materialize_history
from flowcast.schema import FEATURES, STATION_HOUR
from flowcast.sources.outputs import write_lines
from flowcast.sources.tables import read_table
from flowcast.workspace import materialize, resolve_output_folder

__all__ = [
    "validate_requests",
    "parse_requests",
    "score_records",
    "export_scoring_records",
    "request_feature_drift",
    "scoring_path_parity",
    "serving_schema_check",
]


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "score_requests"))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation status and its first missing or invalid feature."""
    validated_df = requests.check_requests(_read_requests(spark, data_dir))
    return validated_df.select("request_id", "status", "feature")


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid requests into numeric columns in the model's feature order."""
    return sanitize_column_names(
        requests.read_json_records(_read_requests(spark, data_dir))
    )


def score_records(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return a predicted flow or an error for each request."""
    bundle = load_model(
        spark, model_path or save_compact_model(materialize_history(spark, data_dir))
    )
    responses = scoring.score_records(_read_requests(spark, data_dir), bundle)
    return responses.drop("received_at", "body")


def export_scoring_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the holdout rows as scoring requests in JSON Lines format."""
    serialized_df = requests.export_json_records(
        filter_to_period(feature_rows(spark, data_dir))
    )
    records = materialize(serialized_df.select(*STATION_HOUR, "record"))
    write_lines(
        records.select("record"),
        f"{resolve_output_folder(spark, out_dir)}/scoring_records",
    )
    return records


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between scoring requests and the history."""
    history = filter_before(feature_rows(spark, data_dir))
    return profiles.compute_request_drift(history, _read_requests(spark, data_dir))


def scoring_path_parity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare table and request scoring for both model types after a save/load round trip."""
    out_dir = resolve_output_folder(spark, out_dir)
    features_df = materialize_by_time(feature_rows(spark, data_dir))

    def check_parity(bundle: ModelBundle) -> DataFrame:
        path = f"{out_dir}/models/{bundle.name}"
        save_model(spark, bundle, path)
        return scoring.compare_scoring_paths(
            filter_to_period(features_df), load_model(spark, path)
        )

    selection = train_and_select(
        filter_before(features_df), compact_candidates(), FEATURES
    )
    return union_all(run_concurrently(spark, check_parity, selection.bundles))


def serving_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare request keys with the features a model trained on this data would require."""
    weather = clean_weather(read_table(spark, data_dir, "weather"))
    required_features = get_training_feature_names(
        hourly_net_flow(spark, data_dir), weather
    )
    return requests.compare_request_keys(
        _read_requests(spark, data_dir), required_features
    )
