"""Immutable hourly flow, published once after a fixed delay.

Hours close based on the trips' ingestion time, `loaded_at`. Spark's watermark is unsuitable because
it would track trip start times: one future-dated trip would close every hour at once, and late
trips would be dropped instead of written to a separate output.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from flowcast.functions.times import timestamp_ntz_literal
from flowcast.operators.calendar import truncate_to_hour
from flowcast.operators.flows import (
    COUNT_KEYS,
    build_flow_series,
    explode_station_visits,
    sum_counts,
)
from flowcast.operators.frames import add_columns_without_inlining
from flowcast.plans.flow_store import COUNT_COLUMNS, FLOW_COLUMNS
from flowcast.schema import STATION_HOUR, TRIPS_SCHEMA
from flowcast.sources.keyed_table import Batch, KeyedTable, by_period
from flowcast.sources.outputs import read_batches, store_batch
from flowcast.streaming.runner import start_batches
from flowcast.workspace import cached


class ClosedHours:
    """Closes each hourly window `wait` after it starts. Only open hours are kept in state.

    Trips should arrive in `loaded_at` order across micro-batches; order within a micro-batch
    does not matter. A trip is late if it was loaded after its hour closed, or if it arrives out
    of order after its hour was published.
    """

    def __init__(
        self, stations: DataFrame, out_dir: str, wait: timedelta = timedelta(hours=24)
    ):
        self.spark = stations.sparkSession
        self.stations = stations
        self.out_dir = out_dir
        self.wait = wait
        self.open_hours = KeyedTable(
            self.spark,
            f"{out_dir}/open",
            COUNT_COLUMNS,
            STATION_HOUR,
            by_period("date", "month"),
        )

    def start(
        self, trips: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start processing the trip stream, resuming from the checkpoint in `out_dir`."""
        return start_batches(trips, self.apply, self.out_dir, trigger_interval)

    def apply(self, trips: DataFrame, batch_id: int) -> None:
        """Process one micro-batch idempotently."""
        if self.open_hours.has_batch(batch_id):
            return
        with_hour = add_columns_without_inlining(
            trips, _hour=truncate_to_hour(trips, "start_date")
        )
        is_late = self._is_late(col("_hour"))
        store_batch(
            with_hour.filter(is_late).drop("_hour"), f"{self.out_dir}/late", batch_id
        )
        on_time = with_hour.filter(~is_late).withColumn("start_date", col("_hour"))
        new_visits = explode_station_visits(on_time, self.stations).dropna(
            subset=COUNT_KEYS
        )
        max_loaded_at = trips.agg(F.max("loaded_at")).first()[0]
        # An hour exactly at the cutoff stays open: more trips may have the same `loaded_at`.
        cutoff = max_loaded_at - self.wait if max_loaded_at else datetime.min
        self._close(
            sum_counts(self.open_hours.read().unionByName(new_visits)), cutoff, batch_id
        )

    def close_all(self) -> None:
        """Publish all remaining open hours. Call this after the stream has permanently stopped.

        Trips that arrive afterwards for an already published hour go to the late trips output.
        """
        counts = self.open_hours.read()
        last_hour = counts.agg(F.max("date")).first()[0]
        cutoff = last_hour + timedelta.resolution if last_hour else datetime.min
        self._close(counts, cutoff, f"end-{self.open_hours.version()}")

    def read(self) -> DataFrame:
        """Return the flow for all closed hours."""
        return read_batches(self.spark, f"{self.out_dir}/closed", FLOW_COLUMNS)

    def read_late_trips(self) -> DataFrame:
        """Return the late-arriving trips that were excluded from the counts."""
        return read_batches(self.spark, f"{self.out_dir}/late", TRIPS_SCHEMA)

    def _closed_before(self) -> datetime:
        stored_cutoff = self.open_hours.notes().get("closed_before")
        return datetime.fromisoformat(stored_cutoff) if stored_cutoff else datetime.min

    def _is_late(self, hour: Column) -> Column:
        is_late = (col("loaded_at") > hour + self.wait) | (
            hour < timestamp_ntz_literal(self._closed_before())
        )
        return coalesce(is_late, lit(False))

    def _close(self, counts: DataFrame, cutoff: datetime, batch_id: Batch) -> None:
        """Publish hours that start before `cutoff`. Writing the open hours commits the batch."""
        cutoff = max(cutoff, self._closed_before())
        is_closed = col("date") < timestamp_ntz_literal(cutoff)
        with cached(counts):
            store_batch(
                build_flow_series(counts.filter(is_closed)),
                f"{self.out_dir}/closed",
                batch_id,
            )
            metadata = {"closed_before": cutoff.isoformat()}
            self.open_hours.replace(counts.filter(~is_closed), batch_id, metadata)
