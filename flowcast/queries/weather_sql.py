"""DuckDB SQL versions of the weather queries, over views named after the input tables."""

from flowcast.queries.flows_sql import HOURLY_NET_FLOW, parse_day_first_sql
from flowcast.schema import FEED_MEASURES, MEASURES

REPORTS = f"""
SELECT * FROM (SELECT * REPLACE (({parse_day_first_sql("date")})::DATE AS date) FROM weather)
WHERE date IS NOT NULL AND zip IS NOT NULL
"""

# One row per report and measure, with the previous and next observations and the imputed value.
CELLS = f"""
WITH cells AS (
    SELECT row_no, zip, date, unnest({list(FEED_MEASURES)}) AS measure,
           nullif(unnest([{", ".join(FEED_MEASURES)}]), 'NaN'::DOUBLE) AS value
    FROM ({REPORTS})
), around AS (
    SELECT *, count(value) OVER behind AS run,
           last_value(value IGNORE NULLS) OVER behind AS previous_value,
           first_value(value IGNORE NULLS) OVER ahead AS next_value
    FROM cells
    WINDOW behind AS (PARTITION BY zip, measure ORDER BY date, row_no),
           ahead AS (PARTITION BY zip, measure ORDER BY date, row_no
                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT *, (count(*) FILTER (value IS NULL)
           OVER (PARTITION BY zip, measure, run ORDER BY date, row_no))::INT AS gap_position,
       next_value + (previous_value - next_value) * pow(0.5, gap_position) AS filled_value
FROM around
"""

WEATHER_GAP_FILL = f"""
SELECT row_no, measure, zip, date, gap_position, previous_value, next_value, filled_value
FROM ({CELLS}) WHERE value IS NULL
"""

WEATHER_FILL_ACCURACY = f"""
WITH days AS (
    SELECT * FROM ({CELLS}) QUALIFY row_no = max(row_no) OVER (PARTITION BY zip, date)
), triples AS (
    SELECT measure, value, lag(value) OVER series AS earlier, lead(value) OVER series AS later
    FROM days WINDOW series AS (PARTITION BY zip, measure ORDER BY date)
)
SELECT measure, count(*) AS checked_values, avg(abs(value - (earlier + later) / 2)) AS midpoint_mae,
       avg(abs(value - earlier)) AS previous_value_mae, stddev_samp(value) AS std_value
FROM triples WHERE value + earlier + later IS NOT NULL GROUP BY measure
"""

WEATHER_DROPPED_MEASURES = f"""
SELECT measure, count(row_no) AS missing_before,
       count(row_no) FILTER (filled_value IS NULL) AS missing_after,
       count(DISTINCT zip) FILTER (filled_value IS NULL) AS blocking_zips, missing_after = 0 AS kept
FROM (SELECT unnest({list(FEED_MEASURES)}) AS measure)
LEFT JOIN ({WEATHER_GAP_FILL}) USING (measure)
GROUP BY measure
"""

_KEPT_VALUES = ", ".join(
    f"max(filled_value) FILTER (kept AND measure = '{name}') AS {name}"
    for name in FEED_MEASURES
)

CLEAN_WEATHER = f"""
WITH judged AS (
    SELECT *, bool_and(filled_value IS NOT NULL) OVER (PARTITION BY measure) AS kept FROM ({CELLS})
)
SELECT filled.*, coalesce(events, 'sunny') AS events
FROM (SELECT row_no, date, zip, {_KEPT_VALUES} FROM judged GROUP BY row_no, date, zip) filled
JOIN weather USING (row_no)
"""

WEATHER_EVENT_ONE_HOT = """
WITH named AS (SELECT row_no, coalesce(events, 'sunny') AS event FROM weather),
listed AS (SELECT *, (SELECT list(DISTINCT event ORDER BY event) FROM named) AS found FROM named)
SELECT row_no, event, (list_position(found, event) - 1)::INT AS category_index,
       [category = event FOR category IN found] AS indicators
FROM listed
"""

ZIP_COVERAGE = f"""
SELECT zip, (SELECT count(*) FROM stations WHERE stations.zip = zips.zip) AS station_count,
       count(date) AS weather_rows, count(DISTINCT date) AS weather_days, min(date) AS first_day,
       max(date) AS last_day, last_day - first_day + 1 - weather_days AS absent_days
FROM (SELECT zip FROM stations UNION SELECT zip FROM weather) zips LEFT JOIN ({REPORTS}) USING (zip)
WHERE zip IS NOT NULL GROUP BY zip
"""

FLOW_WEATHER_MISMATCHES = f"""
WITH days AS (
    SELECT zip, date::DATE AS day, count(DISTINCT station) AS stations, count(*) AS flow_rows
    FROM ({HOURLY_NET_FLOW}) GROUP BY ALL
), paired AS (
    SELECT days.*, count(row_no) AS weather_rows
    FROM days LEFT JOIN ({REPORTS}) w ON w.zip = days.zip AND w.date = day GROUP BY ALL
)
SELECT zip, day, if(weather_rows = 0, 'no_weather', 'repeated_weather') AS problem, stations,
       flow_rows, weather_rows, flow_rows * weather_rows AS feature_rows
FROM paired WHERE weather_rows != 1
"""

FLOW_BY_WEATHER_EVENT = f"""
SELECT coalesce(events, 'sunny') AS event, isodow(f.date) > 5 AS is_weekend,
       hour(f.date)::INT AS hour, count(*) AS station_hours, avg(abs(flow)) AS mean_abs_flow,
       min(flow) AS min_flow, max(flow) AS max_flow
FROM ({HOURLY_NET_FLOW}) f JOIN ({REPORTS}) w ON w.zip = f.zip AND w.date = f.date::DATE
GROUP BY ALL
"""

FLOW_WITH_LATEST_WEATHER = f"""
WITH latest AS (
    SELECT * FROM ({CLEAN_WEATHER}) QUALIFY row_no = max(row_no) OVER (PARTITION BY zip, date)
)
SELECT f.*, w.date AS weather_day, (f.date::DATE - w.date)::INT AS age_days,
       {", ".join(MEASURES)}, events
FROM ({HOURLY_NET_FLOW}) f ASOF LEFT JOIN latest w ON w.zip = f.zip AND w.date <= f.date::DATE
"""
