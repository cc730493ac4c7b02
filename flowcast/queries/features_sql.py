"""DuckDB SQL equivalents of the feature queries, using views named after the input tables."""

from flowcast.queries.flows_sql import HOURLY_NET_FLOW, lag_columns_sql, next_lags_sql
from flowcast.queries.weather_sql import CLEAN_WEATHER
from flowcast.schema import EVENTS, FEATURES, MEASURES

IN_HISTORY = "date < '2015-08-01'"
IN_HOLDOUT = "date >= '2015-08-01' AND date < '2015-09-01'"

FEATURE_COLUMNS = [name.lower().replace("-", "_") for name in FEATURES]

_INDICATORS = ", ".join(
    f"events = '{event}' AS events_{event.lower().replace('-', '_')}"
    for event in EVENTS
)

BUILD_FEATURES_WITH_ROW_NO = f"""
SELECT f.*, {", ".join(MEASURES)}, isodow(f.date) > 5 AS is_weekend,
       isodow(f.date) <= 5 AS is_workingday, {_INDICATORS}, {lag_columns_sql("f.date, row_no")},
       hour(f.date)::INT AS hour, (isodow(f.date) - 1)::INT AS dow, month(f.date)::INT AS month,
       week(f.date)::INT AS woy, row_no
FROM ({HOURLY_NET_FLOW}) f JOIN ({CLEAN_WEATHER}) w ON w.zip = f.zip AND w.date = f.date::DATE
"""

BUILD_FEATURES = f"SELECT * EXCLUDE (row_no) FROM ({BUILD_FEATURES_WITH_ROW_NO})"

PREPARE_DATASETS = f"""
SELECT if({IN_HISTORY}, 'history', 'holdout') AS dataset, *
FROM ({BUILD_FEATURES}) WHERE {IN_HISTORY} OR {IN_HOLDOUT}
"""

HISTORY_PREVIEW = f"""
SELECT (row_number() OVER (ORDER BY station, date, row_no))::INT AS position, * EXCLUDE (row_no)
FROM ({BUILD_FEATURES_WITH_ROW_NO}) WHERE {IN_HISTORY} QUALIFY position <= 10
"""

LATEST_STATION_LAGS = next_lags_sql(BUILD_FEATURES)

TIME_SPLIT_COVERAGE = f"""
SELECT station, count(*) FILTER ({IN_HISTORY}) AS history_rows,
       count(*) FILTER ({IN_HOLDOUT}) AS holdout_rows,
       count(*) - history_rows - holdout_rows AS later_rows, min(date) AS first_date,
       max(date) AS last_date, holdout_rows > 0 AND history_rows = 0 AS unseen
FROM ({BUILD_FEATURES}) GROUP BY station
"""

_IMPUTED_FEATURES = ", ".join(
    f"coalesce({name}::DOUBLE, avg({name}::DOUBLE) FILTER ({IN_HISTORY}) OVER (), 0)"
    for name in FEATURE_COLUMNS
)

FEATURE_VECTORS = f"""
SELECT station, date, flow::DOUBLE AS label, [{_IMPUTED_FEATURES}] AS features,
       [{", ".join(name + " IS NULL" for name in FEATURE_COLUMNS)}] AS was_missing
FROM ({BUILD_FEATURES})
"""

FEATURE_NAMES = f"SELECT unnest({list(FEATURES)}) AS feature"


def feature_values(source_sql: str, extra_columns: str) -> str:
    """Build SQL that unpivots the feature columns into (feature, numeric value) rows."""
    values = ", ".join(f"{name}::DOUBLE" for name in FEATURE_COLUMNS)
    return f"{FEATURE_NAMES}, unnest([{values}]) AS value, {extra_columns} FROM ({source_sql})"


HISTORY_VALUES = feature_values(
    f"SELECT * FROM ({BUILD_FEATURES}) WHERE {IN_HISTORY}", "flow"
)

FEATURE_FLOW_CORRELATION = f"""
SELECT feature, count(value) AS value_count, avg(value) AS mean_value,
       stddev_samp(value) AS std_value,
       if(min(value) < max(value) AND min(flow) < max(flow), corr(value, flow), NULL) AS correlation
FROM ({FEATURE_NAMES})
LEFT JOIN (SELECT * FROM ({HISTORY_VALUES}) WHERE value IS NOT NULL) USING (feature)
GROUP BY feature
"""

_WITH_SEASONAL_FORECAST = f"""
SELECT *, count(*) FILTER ({IN_HISTORY}) OVER season AS support,
       coalesce(avg(flow) FILTER ({IN_HISTORY}) OVER season, 0) AS flow_pred
FROM ({BUILD_FEATURES}) WINDOW season AS (PARTITION BY station, hour, is_weekend)
"""

SEASONAL_BASELINE_FORECAST = f"""
SELECT station, date, flow, support, flow_pred, flow - flow_pred AS residual
FROM ({_WITH_SEASONAL_FORECAST}) WHERE {IN_HOLDOUT}
"""

BASELINE_LEADERBOARD = f"""
WITH seasons AS MATERIALIZED ({_WITH_SEASONAL_FORECAST}), models AS (
    SELECT unnest(['zero', 'last_flow', 'seasonal']) AS model, unnest([1, 2, 3]) AS position,
           (SELECT coalesce(abs(min(flow)), 0) FROM seasons WHERE {IN_HISTORY}) AS target_offset
), errors AS (
    SELECT flow, unnest([1, 2, 3]) AS position,
           abs(flow - unnest([0, coalesce(last_1_flow, 0), flow_pred])) AS error
    FROM seasons WHERE {IN_HOLDOUT}
)
SELECT model, position, target_offset, count(error) AS holdout_rows, avg(error) AS mae,
       avg(error / greatest(abs(flow), pow(2, -52))) AS mape,
       avg(error / greatest(abs(flow + target_offset), pow(2, -52))) AS shifted_mape,
       row_number() OVER (ORDER BY avg(error), position) = 1 AS selected
FROM models LEFT JOIN errors USING (position) GROUP BY model, position, target_offset
"""
