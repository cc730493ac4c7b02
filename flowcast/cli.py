"""Forecast the hourly net flow of bikes at each station."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flowcast.ml.bundle import ModelBundle, load_model
from flowcast.ml.candidates import compact_candidates, standard_candidates
from flowcast.ml.scoring import score_records
from flowcast.operators.splits import DEFAULT_HOLDOUT, Period
from flowcast.plans import forecast, modelling, preparation
from flowcast.plans.layout import RunFolder
from flowcast.queries.catalog import discover_queries
from flowcast.schema import FEATURES
from flowcast.session import create_session_builder
from flowcast.sources.database import Database, read_jdbc
from flowcast.sources.outputs import store
from flowcast.sources.tables import Inputs, read_trips_and_stations, read_table
from flowcast.sources.weather_files import read_weather_csv
from flowcast.streaming.requests import LiveScoring
from flowcast.workspace import materialize

log = logging.getLogger(__name__)

# Read credentials from the environment to keep them out of process lists and shell history.
_CREDENTIALS = {"user": "FLOWCAST_DB_USER", "password": "FLOWCAST_DB_PASSWORD"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and print its summary. Exit with an error on failure."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("flowcast").setLevel(logging.INFO)
    spark = create_session_builder().getOrCreate()
    options.command(spark, options).show(truncate=False)


def _run_pipeline(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """prepare, train and validate, resuming after the last finished stage"""
    inputs = _load_inputs(spark, options)
    holdout = Period(*options.holdout)
    return forecast.run_forecast(
        inputs,
        options.out,
        holdout,
        **_training_settings(options),
        resume=not options.afresh,
    )


def _prepare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """write the history and holdout datasets"""
    inputs = _load_inputs(spark, options)
    holdout = Period(*options.holdout)
    return preparation.prepare_datasets(inputs, options.out, holdout)


def _train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """fit the candidates on the stored history and save the best"""
    return modelling.train_model(
        spark, options.out, **_training_settings(options)
    ).board


def _validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """score the stored holdout with the saved model"""
    return modelling.validate_holdout(spark, options.out)


def _export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """write the stored holdout as requests that the saved model accepts"""
    modelling.export_requests(spark, options.out, options.requests)
    return spark.read.text(options.requests).groupBy().count()


def _score_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """answer files of JSON requests, one per line"""
    requests_df = spark.read.text(options.requests).toDF("body")
    bundle = load_model(spark, RunFolder.at(options.out).model)
    _report_request_schema(bundle)
    responses_df = score_records(requests_df, bundle)
    return store(responses_df, f"{options.answers}/answers").groupBy("status").count()


def _follow(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """answer the request files that have arrived since the last time"""
    # The raw text is the only request identifier here, so keep a copy with the response.
    requests_df = spark.readStream.text(options.requests).selectExpr(
        "value AS body", "value"
    )
    job = LiveScoring(
        spark, RunFolder.at(options.out).model, options.answers, json_col="value"
    )
    _report_request_schema(job.bundle)
    job.start(requests_df, options.every).awaitTermination()
    return job.read().groupBy("status").count()


def _report_request_schema(bundle: ModelBundle) -> None:
    """Log differences between the model's required features and the standard request schema."""
    if extra_features := [name for name in bundle.space.names if name not in FEATURES]:
        log.warning(
            "The model also requires %s, so it refuses standard requests. "
            "Train with --standard-features to avoid that.",
            extra_features,
        )
    if unused_features := [name for name in FEATURES if name not in bundle.space.names]:
        log.info("The model ignores the standard features %s", unused_features)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """run a ready-made query and keep its result as Parquet"""
    query = discover_queries()[options.name]
    out_dir = f"{options.out}/queries/{options.name}"
    writes_files = "out_dir" in inspect.signature(query).parameters
    result_df = query(
        spark, options.data, **({"out_dir": out_dir} if writes_files else {})
    )
    return store(result_df, f"{out_dir}/result")


def _load_inputs(spark: SparkSession, options: argparse.Namespace) -> Inputs:
    if not options.data and not (options.jdbc_url and options.weather_csv):
        raise SystemExit("Give --data, or both --jdbc-url and --weather-csv")
    if options.jdbc_url:
        creds = {
            key: os.environ[name]
            for key, name in _CREDENTIALS.items()
            if name in os.environ
        }
        database = Database(options.jdbc_url, creds)
        # Materialize the tables to avoid a second database read and give Spark size statistics.
        keys = {"trips": "trip_id", "stations": "id"}
        network_dfs = [
            materialize(read_jdbc(spark, database, *table)) for table in keys.items()
        ]
    else:
        network_dfs = read_trips_and_stations(spark, options.data)
    if options.weather_csv:
        return Inputs(*network_dfs, read_weather_csv(spark, options.weather_csv))
    return Inputs(*network_dfs, read_table(spark, options.data, "weather"))


def _training_settings(options: argparse.Namespace) -> dict:
    overrides = {"maxDepth": options.forest_depth, "maxBins": options.forest_bins}
    forest_params = {
        name: value for name, value in overrides.items() if value is not None
    }
    return {
        "candidates": (compact_candidates if options.compact else standard_candidates)(
            **forest_params
        ),
        "features": FEATURES if options.standard_features else None,
    }


def _build_parser() -> argparse.ArgumentParser:
    output_args, input_args, training_args, request_args, response_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    output_args.add_argument(
        "--out", required=True, help="folder of the datasets, model and reports"
    )
    input_args.add_argument(
        "--data", help="folder with trips, stations and weather as Parquet"
    )
    input_args.add_argument(
        "--jdbc-url", help="take trips and stations from this database"
    )
    input_args.add_argument(
        "--weather-csv", help="take the weather from this CSV file or folder"
    )
    input_args.add_argument(
        "--holdout",
        nargs=2,
        type=date.fromisoformat,
        default=[DEFAULT_HOLDOUT.start, DEFAULT_HOLDOUT.end],
        metavar=("START", "END"),
        help="first day of the holdout, and the first day after it",
    )
    training_args.add_argument(
        "--compact", action="store_true", help="fit a tenth of the trees"
    )
    training_args.add_argument(
        "--forest-depth", type=int, help="levels of the forest's trees, up to 30"
    )
    training_args.add_argument(
        "--forest-bins", type=int, help="thresholds per feature in the forest"
    )
    training_args.add_argument(
        "--standard-features",
        action="store_true",
        help="use the 37 standard features instead of every column that the data gives",
    )
    request_args.add_argument("--requests", required=True, help="folder of JSON lines")
    response_args.add_argument(
        "--answers", required=True, help="folder to keep the answers in"
    )

    parser = argparse.ArgumentParser(prog="flowcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, parents=[output_args, *parents]
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("run", _run_pipeline, input_args, training_args).add_argument(
        "--afresh", action="store_true", help="redo finished stages too"
    )
    add_command("prepare", _prepare, input_args)
    add_command("train", _train, training_args)
    add_command("validate", _validate)
    add_command("export", _export, request_args)
    add_command("score", _score_stream, request_args, response_args)
    add_command("follow", _follow, request_args, response_args).add_argument(
        "--every",
        help="keep running, and look for new files this often, e.g. '10 seconds'",
    )
    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder with the input tables as Parquet"
    )
    return parser
