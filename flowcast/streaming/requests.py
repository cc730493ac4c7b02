"""Streaming jobs that score requests and monitor their error rate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowcast.ml.bundle import load_model
from flowcast.ml.scoring import score_records
from flowcast.operators.frames import ensure_parallelism
from flowcast.operators.requests import (
    STATUSES,
    compute_hourly_health,
    get_request_statuses,
    sum_health,
)
from flowcast.schema import FEATURES
from flowcast.sources.keyed_table import KeyedTable, by_period
from flowcast.streaming.runner import start, start_batches
from flowcast.workspace import cached


class LiveScoring:
    """Loads the model once and appends one `score_records` response per request.

    Scoring is stateless and needs no shuffle. Spark's file sink guarantees exactly-once output
    across restarts.
    """

    def __init__(
        self, spark: SparkSession, model_path: str, out_dir: str, json_col: str = "body"
    ):
        self.spark = spark
        self.bundle = load_model(spark, model_path)
        self.out_dir = out_dir
        self.answers = f"{out_dir}/answers"
        self.json_col = json_col
        self._reader = spark.read

    def start(
        self, requests: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start scoring the request stream, resuming from the checkpoint in `out_dir`."""
        responses = score_records(requests, self.bundle, self.json_col).drop(
            self.json_col
        )
        # Set the schema explicitly, since it cannot be inferred until output files exist.
        self._reader = self.spark.read.schema(responses.schema)
        writer = responses.writeStream.format("parquet").option("path", self.answers)
        return start(writer, self.out_dir, trigger_interval)

    def read(self) -> DataFrame:
        """Return all responses written so far."""
        return self._reader.parquet(self.answers)


class RequestHealth:
    """Counts deduplicated requests and failures per hour.

    Duplicates can arrive with unbounded delay, so seen requests are kept in a table rather than in
    executor state. Duplicates share `received_at`, so a batch only looks up its own partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        features: Sequence[str] = FEATURES,
        period: str = "day",
    ):
        self.out_dir = out_dir
        self.features = features
        self.seen = KeyedTable(
            spark,
            f"{out_dir}/seen",
            "request_id bigint, hour_start timestamp_ntz, status string",
            ["request_id"],
            by_period("hour_start", period),
        )
        counts_ddl = ", ".join(f"{name} bigint" for name in ("requests", *STATUSES))
        self.hours = KeyedTable(
            spark,
            f"{out_dir}/hours",
            f"hour_start timestamp_ntz, {counts_ddl}, error_share double",
            ["hour_start"],
            by_period("hour_start", "month"),
            sum_health,
        )

    def start(
        self, requests: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start processing the request stream, resuming from the checkpoint in `out_dir`."""
        return start_batches(requests, self.apply, self.out_dir, trigger_interval)

    def apply(self, requests: DataFrame, batch_id: int) -> None:
        """Process one micro-batch idempotently."""
        with cached(
            get_request_statuses(ensure_parallelism(requests), self.features).distinct()
        ) as statuses:
            with cached(
                statuses.join(self.seen.lookup(statuses), "request_id", "left_anti")
            ) as new_requests:
                # Upsert `seen` last so that a retried batch identifies the same requests as new.
                self.hours.upsert(compute_hourly_health(new_requests), batch_id)
                self.seen.upsert(new_requests, batch_id)

    def read(self) -> DataFrame:
        """Return the current counts for each hour with at least one request."""
        return self.hours.read()
