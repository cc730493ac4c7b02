"""Clean the daily weather feed and join it to station-hours.

Each zip should report once a day, but this is not assumed: days may be missing or duplicated.
Duplicates are ordered by `row_no`, their position in the feed.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    get,
    lag,
    lead,
    lit,
    unix_date,
    when,
)
from pyspark.sql.types import NumericType

from flowcast.functions.columns import number_sql, quoted
from flowcast.functions.times import day_key
from flowcast.operators import series
from flowcast.operators.calendar import as_date
from flowcast.operators.frames import (
    add_columns_without_inlining,
    fill_constant,
    get_last_rows_per_key,
    normalize_columns,
    add_missing_key_rows,
)
from flowcast.operators.gaps import fill_gaps, list_gaps
from flowcast.operators.quality import drop_incomplete_columns
from flowcast.schema import NO_EVENT

REPORT_KEYS = ("row_no", "date", "zip")

# Packs a report's day and `row_no` into a single order-preserving number.
_SORT_KEY_SQL = "unix_date(date) * 100000000000000000000BD + coalesce(row_no, -10000000000000000000BD)"
# Number of measures whose missing-value flags fit in one bitmask.
_GAP_BITS = 63


def parse_weather_reports(raw: DataFrame) -> DataFrame:
    """Return the feed rows that have a zip and a parseable date, with `date` as a calendar day."""
    feed = normalize_columns(raw).filter("zip IS NOT NULL")
    parsed = add_columns_without_inlining(feed, _day=as_date(feed, "date")).filter(
        "_day IS NOT NULL"
    )
    return parsed.withColumn("date", col("_day")).drop("_day")


def fill_events(weather: DataFrame) -> DataFrame:
    """Default missing `events` to sunny, since the feed only names an event when one occurred."""
    return fill_constant(weather, "events", NO_EVENT)


def get_measure_columns(weather: DataFrame) -> list[str]:
    """Return the names of the numeric weather columns, excluding the report keys."""
    numeric_cols = [
        field.name
        for field in weather.schema
        if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_cols if name not in REPORT_KEYS]


def add_missing_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add any missing `measures` as null columns, for consumers that need a fixed schema."""
    null_exprs = [
        f"double(NULL) AS {quoted(name)}" for name in measures if name not in df.columns
    ]
    return df.selectExpr("*", *null_exprs)


def fill_weather(raw: DataFrame) -> DataFrame:
    """Return the reports with events and interior gaps filled, without dropping any measure."""
    reports = fill_events(parse_weather_reports(raw))
    return fill_gaps(reports, get_measure_columns(reports))


def clean_weather(raw: DataFrame) -> DataFrame:
    """Fill gaps and drop incomplete columns so that the reports have no missing values.

    Gaps are filled within each zip. A column that cannot be completed in even one zip is dropped
    for all of them. Finding those columns runs one aggregation; the result itself is lazy.
    """
    reports = fill_events(parse_weather_reports(raw))
    measures = get_measure_columns(reports)
    extra_cols = [
        name
        for name in reports.columns
        if name not in (*REPORT_KEYS, "events", *measures)
    ]
    if extra_cols:
        reports = drop_incomplete_columns(reports, extra_cols)
    unfillable, has_infinity, has_skewed_zip = _inspect_zips(reports, measures)
    fillable = [name for name in measures if name not in unfillable]
    filled = fill_gaps(reports.drop(*unfillable), fillable, in_blocks=has_skewed_zip)
    return drop_incomplete_columns(filled, fillable) if has_infinity else filled


def _inspect_zips(
    reports: DataFrame, measures: Sequence[str]
) -> tuple[list[str], bool, bool]:
    """Return the unfillable measures, whether any value is infinite, and whether any zip is skewed.

    With finite values, a gap is unfillable if and only if it includes a zip's first or last row, so
    only those rows are checked. Using numbers instead of structs and arrays avoids a sort-based
    aggregation.
    """
    values = [f"double({quoted(name)})" for name in measures]
    measure_bits = [(i // _GAP_BITS, 1 << i % _GAP_BITS) for i in range(len(measures))]
    mask_terms = defaultdict(list)
    for value, (word, bit) in zip(values, measure_bits, strict=True):
        mask_terms[word].append(f"if(isnull(nanvl({value}, NULL)), {bit}L, 0L)")
    infinite_sql = (
        " OR ".join(f"abs({value}) = double('inf')" for value in values) or "false"
    )
    flagged = reports.selectExpr(
        "zip",
        f"{_SORT_KEY_SQL} AS place",
        f"{infinite_sql} AS infinite",
        *[f"{' | '.join(terms)} AS gaps_{word}" for word, terms in mask_terms.items()],
    )
    boundary_gaps_sql = "min_by(gaps_{0}, place) | max_by(gaps_{0}, place) AS gaps_{0}"
    zip_stats = flagged.groupBy("zip").agg(
        count("*").alias("reports"),
        bool_or("infinite").alias("infinite"),
        *[expr(boundary_gaps_sql.format(word)) for word in mask_terms],
    )
    max_zip_rows, total_rows, has_infinity, *boundary_gap_flags = zip_stats.selectExpr(
        "coalesce(max(reports), 0)",
        "coalesce(sum(reports), 0)",
        "bool_or(infinite)",
        *[f"bool_or((gaps_{word} & {bit}L) > 0)" for word, bit in measure_bits],
    ).first()
    unfillable = [
        name
        for name, has_gap in zip(measures, boundary_gap_flags, strict=True)
        if has_gap
    ]
    return (
        unfillable,
        bool(has_infinity),
        series.is_long_series(reports.sparkSession, max_zip_rows, total_rows),
    )


def list_weather_gaps(raw: DataFrame) -> DataFrame:
    """List every missing value in the reports, with its imputed value if there is one."""
    reports = parse_weather_reports(raw)
    return list_gaps(reports, get_measure_columns(reports))


def summarize_dropped_measures(raw: DataFrame) -> DataFrame:
    """Count, per measure, missing values before and after filling and zips with unfilled gaps."""
    is_unfilled = col("filled_value").isNull()
    summary = (
        list_weather_gaps(raw)
        .groupBy("measure")
        .agg(
            count("*").alias("missing_before"),
            count_if(is_unfilled).alias("missing_after"),
            count_distinct(when(is_unfilled, col("zip"))).alias("blocking_zips"),
        )
    )
    full_summary = add_missing_key_rows(
        summary, "measure", get_measure_columns(normalize_columns(raw))
    ).fillna(0)
    return full_summary.withColumn("kept", col("missing_after") == 0)


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each zip and day."""
    return get_last_rows_per_key(reports, ["zip", "date"], "row_no", 1)


def evaluate_fill_accuracy(raw: DataFrame) -> DataFrame:
    """Measure the error of midpoint imputation against observed values.

    Uses each day's latest report, wherever the previous and next reports also have a value. The
    forward-fill error and the measure's standard deviation are included as baselines.
    """
    reports = get_latest_reports(parse_weather_reports(raw))
    measures = get_measure_columns(reports)
    values = expr(f"array({', '.join(map(number_sql, measures))})")
    zip_window = Window.partitionBy("zip").orderBy("date")
    with_adjacent = reports.withColumn("own", values).select(
        "own",
        lag("own").over(zip_window).alias("before"),
        lead("own").over(zip_window).alias("after"),
    )
    exploded = with_adjacent.selectExpr(
        "posexplode(arrays_zip(own, before, after)) AS (place, cell)"
    )
    errors = (
        exploded.select("place", "cell.*")
        .dropna()
        .groupBy("place")
        .agg(
            expr("count(*) AS checked_values"),
            expr("avg(abs(own - (before + after) / 2)) AS midpoint_mae"),
            expr("avg(abs(own - before)) AS previous_value_mae"),
            expr("stddev(own) AS std_value"),
        )
    )
    return errors.select(
        get(lit(measures), "place").alias("measure"), *errors.columns[1:]
    )


def join_weather(flow: DataFrame, weather: DataFrame, how: str = "inner") -> DataFrame:
    """Join station-hours to weather rows on zip and calendar day.

    An inner join drops hours without weather. Duplicate weather days produce duplicate hours.
    """
    # A derived join key forces a separate shuffle on each side. Adaptive query execution needs
    # that to split a skewed zip across multiple tasks.
    join_key = unix_date(day_key(col("date")))
    daily_weather = weather.withColumn("_day", join_key).drop("date")
    return (
        flow.withColumn("_day", join_key)
        .join(daily_weather, ["zip", "_day"], how)
        .drop("_day")
    )


def join_latest_weather(flow: DataFrame, weather: DataFrame) -> DataFrame:
    """As-of join each station-hour to its zip's latest report on or before that day, of any age.

    Adds `weather_day` and `age_days`; these and the weather columns are null if no report matches.
    The lookup runs over distinct days, so its size per zip is bounded by the date range. `flow` is
    read twice.
    """
    flow_days = flow.select(
        "zip", day_key(col("date")).alias("date"), lit(True).alias("wanted")
    )
    report_days = weather.select("zip", "date", col("date").alias("weather_day"))
    days = (
        flow_days.unionByName(report_days, allowMissingColumns=True)
        .groupBy("zip", "date")
        .agg(F.max("wanted").alias("wanted"), F.max("weather_day").alias("weather_day"))
    )
    as_of_window = Window.partitionBy("zip").orderBy("date")
    matches = days.withColumn(
        "weather_day", F.max("weather_day").over(as_of_window)
    ).filter("wanted")
    latest_reports = get_latest_reports(weather).withColumnRenamed(
        "date", "weather_day"
    )
    daily_weather = matches.drop("wanted").join(latest_reports, ["zip", "weather_day"])
    with_age = daily_weather.withColumn("age_days", datediff("date", "weather_day"))
    return join_weather(flow, with_age, "left")
