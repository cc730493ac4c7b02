"""End-to-end forecast pipeline: preparation, training and validation, resumable between stages."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from flowcast.ml.candidates import Candidates, describe_candidates, standard_candidates
from flowcast.operators.splits import DEFAULT_HOLDOUT, Period
from flowcast.plans import modelling, preparation
from flowcast.plans.layout import RunFolder
from flowcast.plans.progress import RunCheckpoint
from flowcast.sources.outputs import read_report
from flowcast.sources.tables import Inputs

log = logging.getLogger(__name__)


def run_forecast(
    inputs: Inputs,
    out_dir: str,
    holdout: Period = DEFAULT_HOLDOUT,
    candidates: Candidates | None = None,
    features: Sequence[str] | None = None,
    resume: bool = True,
) -> DataFrame:
    """Build datasets, a saved model and reports from raw tables, and return a one-row summary.

    A failing stage raises, and later stages do not run. A rerun in the same directory reuses stages
    completed with the same settings and restarts from the first incomplete or changed stage.
    Changes to the inputs are not detected; pass `resume=False` if they have changed.
    """
    spark = inputs.trips.sparkSession
    candidates = standard_candidates() if candidates is None else candidates
    checkpoint = RunCheckpoint(spark, out_dir)

    def run_stage(stage: str, job: Callable[[], object], **settings: object) -> None:
        if resume and checkpoint.has_finished(stage, settings):
            log.info("Reusing the finished %s in %s", stage, out_dir)
            return
        log.info("Starting %s", stage)
        job()
        checkpoint.finish(stage, settings)

    run_stage(
        "preparation",
        lambda: preparation.prepare_datasets(inputs, out_dir, holdout),
        holdout=[str(holdout.start), str(holdout.end)],
    )
    run_stage(
        "training",
        lambda: modelling.train_model(spark, out_dir, candidates, features),
        candidates=describe_candidates(candidates),
        features=list(features or []),
    )
    run_stage("validation", lambda: modelling.validate_holdout(spark, out_dir))
    return read_run_summary(spark, out_dir)


def read_run_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the row counts, selected model and error metrics from a completed run's reports."""
    folder = RunFolder.at(out_dir)
    training = read_report(spark, folder.training_summary, modelling.TRAINING_SUMMARY)
    validation = read_report(
        spark, folder.validation_summary, modelling.VALIDATION_SUMMARY
    )
    return training.join(validation, ["model", "target_offset"]).select(
        "history_rows",
        "holdout_rows",
        "model",
        "target_offset",
        "test_mae",
        "zero_mae",
        "mae",
        "mape",
        "shifted_mape",
    )
