"""DuckDB SQL equivalents of the data quality queries, using views named after the input tables."""

from flowcast.queries import flows_sql
from flowcast.queries.features_sql import BUILD_FEATURES, IN_HISTORY, IN_HOLDOUT
from flowcast.queries.weather_sql import REPORTS, WEATHER_DROPPED_MEASURES
from flowcast.schema import TABLE_SCHEMAS


def _null_profile_sql(table: str) -> str:
    count_exprs = []
    for field in TABLE_SCHEMAS[table]:
        nan_clause = (
            f"OR isnan({field.name})" if field.dataType.typeName() == "double" else ""
        )
        count_exprs.append(f"count(*) FILTER ({field.name} IS NULL {nan_clause})")
    return f"""
    SELECT '{table}' AS table_name, unnest({TABLE_SCHEMAS[table].names}) AS column_name,
           count(*) AS row_count, unnest([{", ".join(count_exprs)}]) AS missing
    FROM {table}
    """


NULL_PROFILE = " UNION ALL ".join(
    map(_null_profile_sql, ("trips", "stations", "weather"))
)

COMPLETENESS_GATE = f"""
WITH gaps AS (
    SELECT 'raw' AS stage, row_count, column_name, missing FROM ({_null_profile_sql("weather")})
    UNION ALL
    SELECT unnest(['filled', 'clean']), (SELECT count(*) FROM ({REPORTS})), measure,
           unnest([missing_after, 0])
    FROM ({WEATHER_DROPPED_MEASURES})
)
SELECT stage, row_count, sum(missing)::BIGINT AS missing_cells,
       coalesce(list(column_name ORDER BY column_name) FILTER (missing > 0), []) AS failing_columns,
       missing_cells = 0 AS passed
FROM gaps GROUP BY stage, row_count
"""

TRIP_LOSS_AUDIT = f"""
WITH judged AS (
    SELECT trip_id, CASE WHEN a.id IS NULL THEN 'unknown_start_station'
                         WHEN b.id IS NULL THEN 'unknown_end_station'
                         WHEN ({flows_sql.parse_day_first_sql("start_date")}) IS NULL THEN 'unreadable_start'
                         WHEN trip_id IS NULL THEN 'null_trip_id'
                         WHEN a.zip IS NULL OR b.zip IS NULL THEN 'null_zip'
                         ELSE 'counted' END AS found
    FROM trips LEFT JOIN stations a ON a.id = start_station
    LEFT JOIN stations b ON b.id = end_station
)
SELECT outcome, count(found) AS trip_rows, count(DISTINCT trip_id) AS distinct_trip_ids
FROM (SELECT unnest(['unknown_start_station', 'unknown_end_station', 'unreadable_start',
                     'null_trip_id', 'null_zip', 'counted']) AS outcome)
LEFT JOIN judged ON found = outcome GROUP BY outcome
"""

STAGE_SHAPES = f"""
WITH features AS MATERIALIZED ({BUILD_FEATURES}), widths AS MATERIALIZED (
    SELECT 25 - count(*) AS of_weather,
           39 - count(*) FILTER (measure != 'max_gust_speedmph') AS of_features
    FROM ({WEATHER_DROPPED_MEASURES}) WHERE NOT kept
), shapes (stage, row_count, column_count) AS (
    SELECT 'trips', count(*), 7 FROM trips
    UNION ALL SELECT 'weather', count(*), 25 FROM weather
    UNION ALL SELECT 'trips_with_stations', count(*), 19 FROM ({flows_sql.JOINED_TRIPS})
    UNION ALL SELECT 'clean_weather', count(*), (SELECT of_weather FROM widths) FROM ({REPORTS})
    UNION ALL SELECT 'hourly_departures', count(*), 4 FROM ({flows_sql.HOURLY_DEPARTURES})
    UNION ALL SELECT 'hourly_arrivals', count(*), 4 FROM ({flows_sql.HOURLY_ARRIVALS})
    UNION ALL SELECT 'hourly_net_flow', count(*), 4 FROM ({flows_sql.HOURLY_NET_FLOW})
    UNION ALL
    SELECT unnest(['build_features', 'history', 'holdout']),
           unnest([count(*), count(*) FILTER ({IN_HISTORY}), count(*) FILTER ({IN_HOLDOUT})]),
           (SELECT of_features FROM widths)
    FROM features
)
SELECT stage, row_count, column_count::INT AS column_count FROM shapes
"""

REPEATED_TRIPS = """
SELECT trip_id, count(*) AS trip_rows,
       count(DISTINCT (start_date, end_date, start_station, end_station, rider_type)) AS versions,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
       CASE WHEN versions > 1 THEN 'conflicting'
            WHEN count(DISTINCT loaded_at) > 1 THEN 'reloaded' ELSE 'copied' END AS kind
FROM trips WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING trip_rows > 1
"""
