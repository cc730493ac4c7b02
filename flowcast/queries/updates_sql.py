"""Expected results of the incremental updates, as DuckDB SQL over the full input tables."""

from flowcast.queries.flows_sql import (
    FLOW_LAGS,
    HOURLY_NET_FLOW,
    TRIPS_WITH_STATIONS,
    lag_columns_sql,
    net_flow,
)

MERGE_LATE_TRIPS = f"""
WITH visits AS (
    SELECT unnest([start_station, end_station]) AS station, date_trunc('hour', start_date) AS date,
           1 + (loaded_at >= '2015-07-01')::INT + (loaded_at >= '2015-08-01')::INT AS batch
    FROM ({TRIPS_WITH_STATIONS})
)
SELECT station, date, zip, flow, min(batch) AS first_batch, max(batch) AS last_batch
FROM ({HOURLY_NET_FLOW}) JOIN visits USING (station, date) GROUP BY ALL
"""

_EARLIER_FLOW = net_flow("loaded_at < '2015-08-01'")

REFRESH_FLOW_LAGS = f"""
WITH earlier AS MATERIALIZED (SELECT *, {lag_columns_sql("date")} FROM ({_EARLIER_FLOW}))
SELECT changed.*, if(earlier.flow IS NULL, 'inserted', 'updated') AS change,
       earlier.flow AS old_flow
FROM ({FLOW_LAGS} EXCEPT SELECT * FROM earlier) changed LEFT JOIN earlier USING (station, date)
"""
