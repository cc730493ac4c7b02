"""Expected results of the streaming queries, as DuckDB SQL over the full input tables."""

from flowcast.queries.flows_sql import (
    HOURLY_NET_FLOW,
    net_flow,
    next_lags_sql,
    two_sided_counts_sql,
)
from flowcast.queries.requests_sql import CHECKED_REQUESTS

STREAM_HOURLY_NET_FLOW = two_sided_counts_sql()

STREAM_LATEST_LAGS = next_lags_sql(HOURLY_NET_FLOW)

STREAM_CLOSED_HOUR_FLOW = net_flow(
    "loaded_at <= date_trunc('hour', start_date) + INTERVAL 24 HOUR"
)

STREAM_REQUEST_HEALTH = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS requests,
       count(*) FILTER (status = 'ok') AS ok, count(*) FILTER (status = 'malformed') AS malformed,
       count(*) FILTER (status = 'missing_feature') AS missing_feature,
       count(*) FILTER (status = 'bad_value') AS bad_value,
       avg((status != 'ok')::INT) AS error_share
FROM (SELECT DISTINCT request_id, received_at, status FROM ({CHECKED_REQUESTS})) GROUP BY 1
"""
