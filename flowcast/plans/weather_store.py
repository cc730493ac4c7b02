"""A persistent weather table with one current row per zip and day, upserted from delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from flowcast.operators.weather import get_latest_reports, parse_weather_reports
from flowcast.schema import FEED_MEASURES
from flowcast.sources.keyed_table import Batch, KeyedTable, by_period
from flowcast.sources.weather_files import parse_weather_files

_KEYS = ("zip", "date")
_VALUE_COLUMNS = (*FEED_MEASURES, "events")

# Deduplication keeps the row that sorts highest on these columns. Feed rows have nulls and sort lowest.
_PRECEDENCE_COLUMNS = ("delivered_at", "file_id", "record_no")

_SCHEMA = ", ".join(
    [
        "zip bigint, date date",
        *[f"{measure} double" for measure in FEED_MEASURES],
        "events string, delivered_at timestamp_ntz, file_id bigint, record_no int, in_feed boolean",
    ]
)


class WeatherStore(KeyedTable):
    """Weather table that tracks row provenance, so file loads are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, path: str, period: str = "month"):
        super().__init__(
            spark, path, _SCHEMA, _KEYS, by_period("date", period), _get_current_rows
        )

    def add_feed(self, raw_weather: DataFrame) -> None:
        """Run the one-time initial load of the feed's latest report for each zip and day."""
        feed = get_latest_reports(parse_weather_reports(raw_weather)).selectExpr(
            *_KEYS,
            *[f"nanvl({measure}, NULL) AS {measure}" for measure in FEED_MEASURES],
            "events",
            *[f"NULL AS {name}" for name in _PRECEDENCE_COLUMNS],
            "true AS in_feed",
        )
        self.upsert(feed, "feed")

    def add_deliveries(self, deliveries: DataFrame, batch: Batch | None = None) -> None:
        """Upsert the records of delivered files. A record replaces its whole row, nulls included.

        `batch` defaults to a fingerprint of the file ids, so a repeated set of files is skipped
        without being read.
        """
        batch = _compute_fingerprint(deliveries) if batch is None else batch
        records = parse_weather_files(deliveries).dropna(subset=_KEYS)
        self.upsert(_get_current_rows(records.withColumn("in_feed", lit(False))), batch)

    def current(self) -> DataFrame:
        """Return the current rows with `file_id` and `change` (`kept`, `replaced` or `inserted`)."""
        change_sql = "if(file_id IS NULL, 'kept', if(in_feed, 'replaced', 'inserted'))"
        return self.read().selectExpr(
            *_KEYS, *_VALUE_COLUMNS, "file_id", f"{change_sql} AS change"
        )


def _get_current_rows(rows: DataFrame) -> DataFrame:
    latest_row_sql = f"max_by(struct({', '.join(_VALUE_COLUMNS + _PRECEDENCE_COLUMNS)}), struct({', '.join(_PRECEDENCE_COLUMNS)}))"
    deduplicated = rows.groupBy(*_KEYS).agg(
        expr(latest_row_sql).alias("row"), F.max("in_feed").alias("in_feed")
    )
    return deduplicated.select(*_KEYS, "row.*", "in_feed")


def _compute_fingerprint(deliveries: DataFrame) -> str:
    count, digest = deliveries.selectExpr(
        "count(*)", "hex(bit_xor(xxhash64(file_id)))"
    ).first()
    return f"{count}-files-{digest}"
