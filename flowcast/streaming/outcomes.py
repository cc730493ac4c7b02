"""Streaming evaluation of served predictions against actual flows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, rint, struct, when
from pyspark.sql.streaming import StreamingQuery

from flowcast.functions.times import hour_bucket
from flowcast.ml.bundle import load_model
from flowcast.ml.scoring import score_table
from flowcast.operators.evaluation import add_residual
from flowcast.operators.flows import COUNT_INPUT_COLUMNS, compute_hourly_counts
from flowcast.operators.frames import ensure_parallelism, union_all
from flowcast.operators.requests import read_json_records
from flowcast.plans.flow_store import CountStore
from flowcast.schema import STATION_HOUR
from flowcast.sources.keyed_table import DEFAULT_PERIOD, KeyedTable, by_period
from flowcast.streaming.runner import start_batches
from flowcast.workspace import cached


class RequestOutcomes:
    """Joins each valid request's prediction to the actual flow for its station and hour received.

    A request and the trips for its hour can arrive in either order, with unbounded delay. Instead
    of a watermarked join, each side is stored and looked up by the other side's micro-batches.
    """

    def __init__(
        self,
        stations: DataFrame,
        model_path: str,
        out_dir: str,
        period: str = DEFAULT_PERIOD,
    ):
        spark = stations.sparkSession
        self.stations = stations
        self.out_dir = out_dir
        self.bundle = load_model(spark, model_path)
        self.counts = CountStore(spark, f"{out_dir}/counts", period)
        self.outcomes = KeyedTable(
            spark,
            f"{out_dir}/outcomes",
            "request_id bigint, station bigint, date timestamp_ntz, flow bigint, flow_pred double",
            ["request_id"],
            by_period("date", period),
        )

    def start(
        self, requests: DataFrame, trips: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start processing both streams, resuming from their shared checkpoint."""
        tagged_streams = [
            requests.select(
                struct("request_id", "received_at", "body").alias("request")
            ),
            trips.select(struct(*COUNT_INPUT_COLUMNS).alias("trip")),
        ]
        return start_batches(
            union_all(tagged_streams), self.apply, self.out_dir, trigger_interval
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of requests and trips idempotently."""
        requests, trips = (
            batch_df.filter(isnotnull(tag)).select(f"{tag}.*")
            for tag in ("request", "trip")
        )
        with cached(compute_hourly_counts(trips, self.stations)) as new_counts:
            self.counts.add_counts(new_counts, batch_id)
            scored = self._answer(requests)
            affected = self.outcomes.lookup(new_counts, on=STATION_HOUR).select(
                scored.columns
            )
            with cached(scored.union(affected).distinct()) as to_upsert:
                flow = self.counts.flow_at(to_upsert.select(*STATION_HOUR).distinct())
                self.outcomes.upsert(
                    to_upsert.join(flow, list(STATION_HOUR), "left"), batch_id
                )

    def read(self) -> DataFrame:
        """Return each valid request's current outcome. The residual is null if flow is missing."""
        return add_residual(self.outcomes.read())

    def _answer(self, requests: DataFrame) -> DataFrame:
        parsed = read_json_records(
            ensure_parallelism(requests), features=self.bundle.space.names
        )
        integral_station = when(col("station") == rint("station"), col("station"))
        scored = score_table(parsed, self.bundle).select(
            "request_id",
            integral_station.try_cast("long").alias("id"),
            hour_bucket(col("received_at")).alias("date"),
            "flow_pred",
        )
        return scored.join(
            self.stations.selectExpr("id", "id AS station"), "id", "left"
        ).drop("id")
