"""The request queries in DuckDB's SQL, over views named after the input tables.

DuckDB also accepts trailing commas and a bare NaN as JSON. The queries rightly do not, so the two
agree only on requests without those.
"""

from flowcast.queries.features_sql import (
    FEATURE_COLUMNS,
    FEATURE_NAMES,
    HISTORY_VALUES,
    feature_values,
)
from flowcast.queries.flows_sql import HOURLY_NET_FLOW
from flowcast.queries.weather_sql import CELLS, REPORTS
from flowcast.schema import EVENT_FEATURES, FEATURES, FEED_MEASURES

_NUMBER_PATTERN = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"

CHECKED_REQUESTS = f"""
WITH documents AS (
    SELECT request_id, received_at, if(json_valid(body), body, 'null')::JSON AS document
    FROM score_requests
), members AS (
    SELECT *, list_reverse(json_keys(document)) AS names,
           list_reverse(json_extract_string(document, '$.*')) AS texts
    FROM documents
), valued AS (
    SELECT *, [name FOR name IN {list(FEATURES)} IF NOT list_contains(names, name)][1] AS absent,
           [CASE WHEN text IS NULL THEN NULL WHEN text = 'true' THEN 1 WHEN text = 'false' THEN 0
                 WHEN regexp_full_match(text, '{_NUMBER_PATTERN}') THEN text::DOUBLE ELSE 'NaN'::DOUBLE END
            FOR text IN [texts[list_position(names, name)] FOR name IN {list(FEATURES)}]] AS numbers
    FROM members
), judged AS (
    SELECT *, {list(FEATURES)}[list_position([isfinite(x) FOR x IN numbers], false)] AS unusable
    FROM valued
)
SELECT request_id, received_at, numbers,
       CASE WHEN json_type(document) != 'OBJECT' THEN 'malformed'
            WHEN absent IS NOT NULL THEN 'missing_feature'
            WHEN unusable IS NOT NULL THEN 'bad_value' ELSE 'ok' END AS status,
       if(status = 'malformed', NULL, coalesce(absent, unusable)) AS feature
FROM judged
"""

VALIDATE_REQUESTS = f"SELECT request_id, status, feature FROM ({CHECKED_REQUESTS})"

_FEATURE_VALUE_COLUMNS = ", ".join(
    f"numbers[{i}] AS {name}" for i, name in enumerate(FEATURE_COLUMNS, start=1)
)

PARSE_REQUESTS = f"""
SELECT request_id, received_at, {_FEATURE_VALUE_COLUMNS} FROM ({CHECKED_REQUESTS}) WHERE status = 'ok'
"""

REQUEST_FEATURE_DRIFT = f"""
WITH learned AS (
    SELECT feature, avg(value) AS history_mean, min(value) AS history_min, max(value) AS history_max
    FROM ({FEATURE_NAMES}) LEFT JOIN ({HISTORY_VALUES}) USING (feature) GROUP BY feature
)
SELECT learned.*, avg(value) AS request_mean, count(value) AS request_values,
       count(request_id) - count(value) AS request_nulls,
       count(*) FILTER (value < history_min - 1e-6 OR value > history_max + 1e-6) AS out_of_range
FROM learned LEFT JOIN ({feature_values(PARSE_REQUESTS, "request_id")}) USING (feature) GROUP BY ALL
"""

_ALWAYS_REQUIRED = [
    name for name in FEATURES if name not in (*FEED_MEASURES, *EVENT_FEATURES)
]

SERVING_SCHEMA_CHECK = f"""
WITH required AS (
    SELECT unnest({[*_ALWAYS_REQUIRED, *FEED_MEASURES]}) AS name
    EXCEPT SELECT measure FROM ({CELLS}) WHERE value IS NULL AND filled_value IS NULL
    UNION SELECT 'events_' || coalesce(events, 'sunny')
    FROM ({HOURLY_NET_FLOW}) f JOIN ({REPORTS}) w ON w.zip = f.zip AND w.date = f.date::DATE
), objects AS (
    SELECT DISTINCT request_id, if(json_valid(body), body, 'null') AS document FROM score_requests
    WHERE json_type(document) = 'OBJECT'
), sent AS (
    SELECT name, count(DISTINCT request_id) AS requests
    FROM (SELECT request_id, unnest(json_keys(document)) AS name FROM objects) GROUP BY name
)
SELECT name, name IN (FROM required) AS in_model, name IN {FEATURES} AS in_standard,
       coalesce(requests, 0) AS sent,
       if(name IN (FROM required), (SELECT count(*) FROM objects) - coalesce(requests, 0), 0)
           AS refused
FROM (FROM required UNION SELECT name FROM sent UNION SELECT unnest({list(FEATURES)}))
LEFT JOIN sent USING (name)
"""
