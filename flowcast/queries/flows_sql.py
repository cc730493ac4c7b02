"""DuckDB SQL equivalents of the trip and flow queries, using views named after the input tables."""

from flowcast.schema import LAGS


def parse_day_first_sql(column: str) -> str:
    """Build SQL that parses a day-first timestamp, returning null for invalid input."""
    pattern = r"\d\d?/\d\d?/\d{4}( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?"
    formats = "['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y']"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN try_strptime({column}, {formats}) END"


def _station_details_sql(side: str, alias: str) -> str:
    return (
        f"{alias}.id AS {side}_id, {alias}.name AS {side}_name, {alias}.lat AS {side}_lat, "
        f"{alias}.long AS {side}_lon, {alias}.zip AS {side}_zip, "
        f"{alias}.dock_count AS {side}_dock_count"
    )


JOINED_TRIPS = f"""
SELECT t.*, {_station_details_sql("start", "a")}, {_station_details_sql("end", "b")}
FROM trips t JOIN stations a ON a.id = t.start_station JOIN stations b ON b.id = t.end_station
"""

TRIPS_WITH_STATIONS = f"""
SELECT * REPLACE ({parse_day_first_sql("start_date")} AS start_date, {parse_day_first_sql("end_date")} AS end_date)
FROM ({JOINED_TRIPS})
"""

TRIP_CALENDAR = f"""
SELECT trip_id, {parse_day_first_sql("start_date")} AS start_time, {parse_day_first_sql("end_date")} AS end_time,
       start_time::DATE AS start_day, date_trunc('hour', start_time) AS start_hour,
       hour(start_time)::INT AS hour, (isodow(start_time) - 1)::INT AS dow,
       month(start_time)::INT AS month, week(start_time)::INT AS woy,
       isodow(start_time) > 5 AS is_weekend, isodow(start_time) <= 5 AS is_workingday
FROM trips
"""


def _side_counts_sql(
    side: str, count_alias: str, time_column: str = "start_date", where: str = "true"
) -> str:
    return f"""
    SELECT {side}_station AS station, date_trunc('hour', {time_column}) AS date, {side}_zip AS zip,
           count(trip_id) AS {count_alias}
    FROM ({TRIPS_WITH_STATIONS})
    WHERE {time_column} IS NOT NULL AND {side}_zip IS NOT NULL AND {where}
    GROUP BY ALL
    """


def two_sided_counts_sql(arrival_time: str = "start_date", where: str = "true") -> str:
    """Build SQL for counts and net flow of matching trips in hours with departures and arrivals."""
    return f"""
    SELECT station, date, zip, departures, arrivals, departures - arrivals AS flow
    FROM ({_side_counts_sql("start", "departures", where=where)})
    JOIN ({_side_counts_sql("end", "arrivals", arrival_time, where)}) USING (station, date, zip)
    """


def net_flow(where: str = "true") -> str:
    """Build SQL for the hourly net flow of trips matching `where`."""
    return f"SELECT station, date, zip, flow FROM ({two_sided_counts_sql(where=where)})"


def lag_columns_sql(order_by: str) -> str:
    """Build SQL for the lag features, partitioned by station and ordered by `order_by`."""
    window = f"(PARTITION BY station ORDER BY {order_by})"
    return ", ".join(
        f"(lag(flow, {k}) OVER {window})::DOUBLE AS last_{k}_flow" for k in LAGS
    )


def next_lags_sql(source_sql: str) -> str:
    """Build SQL for the lag features of each station's next row."""
    lags = ", ".join(
        f"list(flow ORDER BY date DESC)[{k}]::DOUBLE AS last_{k}_flow" for k in LAGS
    )
    return f"SELECT station, zip, max(date) AS last_date, {lags} FROM ({source_sql}) GROUP BY ALL"


HOURLY_DEPARTURES = _side_counts_sql("start", "departures")

HOURLY_ARRIVALS = _side_counts_sql("end", "arrivals")

HOURLY_NET_FLOW = net_flow()

JOIN_COUNTS = two_sided_counts_sql()

NET_FLOW_BY_ARRIVAL_TIME = two_sided_counts_sql("end_date")

DAILY_STATION_DEPARTURES = f"""
SELECT start_station AS station, start_date::DATE AS day, count(trip_id) AS departures
FROM ({TRIPS_WITH_STATIONS}) WHERE start_date IS NOT NULL GROUP BY ALL
"""

NET_FLOW_WITH_ONE_SIDED_HOURS = f"""
SELECT station, date, zip, coalesce(d.departures, 0) AS departures,
       coalesce(a.arrivals, 0) AS arrivals,
       coalesce(d.departures, 0) - coalesce(a.arrivals, 0) AS flow
FROM ({HOURLY_DEPARTURES}) d FULL JOIN ({HOURLY_ARRIVALS}) a USING (station, date, zip)
"""

FLOW_LAGS = f"SELECT *, {lag_columns_sql('date')} FROM ({HOURLY_NET_FLOW})"

FLOW_LAG_AGES = f"""
WITH hours AS MATERIALIZED (
    SELECT station, date, row_number() OVER (PARTITION BY station ORDER BY date) AS place
    FROM ({HOURLY_NET_FLOW})
), ages AS (
    SELECT lag, date_diff('hour', earlier.date, h.date) AS age
    FROM (SELECT *, unnest({list(LAGS)}) AS lag FROM hours) h
    JOIN hours earlier ON earlier.station = h.station AND earlier.place = h.place - lag
)
SELECT lag, count(*) AS lagged_rows, avg((age = lag)::INT) AS on_time_share,
       avg(age) AS mean_age_hours, max(age) AS max_age_hours
FROM ages GROUP BY lag
"""

_CLOCK_LAG_COLUMNS = ", ".join(
    f"""coalesce((SELECT flow FROM hours earlier WHERE earlier.station = h.station
                  AND earlier.date = h.date - INTERVAL {k} HOUR), 0) AS flow_{k}h_ago"""
    for k in LAGS
)

FLOW_CLOCK_LAGS = f"""
WITH hours AS MATERIALIZED ({NET_FLOW_WITH_ONE_SIDED_HOURS})
SELECT station, date, flow, {_CLOCK_LAG_COLUMNS} FROM hours h
"""

STATION_REBALANCING_NEED = f"""
WITH running AS (
    SELECT station, date::DATE AS day, flow,
           sum(flow) OVER (PARTITION BY station, date::DATE ORDER BY date) AS total
    FROM ({NET_FLOW_WITH_ONE_SIDED_HOURS})
)
SELECT station, day, sum(flow)::BIGINT AS net_flow, greatest(max(total), 0)::BIGINT AS bikes_needed,
       greatest(-min(total), 0)::BIGINT AS docks_needed, dock_count,
       bikes_needed + docks_needed > dock_count AS needs_rebalancing
FROM running JOIN stations ON id = station GROUP BY station, day, dock_count
"""

SORTED_FLOW_EXPORT = f"""
SELECT row_number() OVER (ORDER BY station, date) AS position, * FROM ({HOURLY_NET_FLOW})
"""
