"""SQL expressions and common table expressions (CTEs) shared by the DuckDB queries.

Timestamps are converted to timezone-naive UTC, so no query depends on the session time zone.
"""

IS_VALID_VALUE = "value >= 0 AND NOT isnan(value)"
HAS_DEVICE_AND_TS = "device_id IS NOT NULL AND ts IS NOT NULL"


def _select_in_utc(table: str, column: str) -> str:
    return f"SELECT * REPLACE (make_timestamp(epoch_us({column})) AS {column}) FROM {table}"


def time_text(text: str) -> str:
    """Return SQL that parses an ISO 8601 string to a UTC timestamp, or null if it is invalid."""
    hh_mm_pattern = r"([01]\d|2[0-3]):[0-5]\d"
    return rf"""
        CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d[T ]{hh_mm_pattern}:[0-5]\d(\.\d+)?(Z|[+-]{hh_mm_pattern})?')
        THEN TRY_CAST(regexp_extract({text}, '^.{{19}}(\.\d{{1,6}})?') AS TIMESTAMP)
             - to_minutes(coalesce(
                   TRY_CAST(regexp_extract({text}, '([+-])\d\d:\d\d$', 1) || '1' AS INT)
                   * (60 * TRY_CAST(regexp_extract({text}, '[+-](\d\d):\d\d$', 1) AS INT)
                      + TRY_CAST(right({text}, 2) AS INT)), 0))
        END"""


def format_lake_timestamp(timestamp: str) -> str:
    """Return SQL that formats a timestamp as the ISO 8601 string stored in the lake."""
    return f"replace(strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+00:00'"


def rounded_mean(value: str = "value") -> str:
    """Return SQL for the exact decimal mean, rounded half up to two places.

    Uses integers scaled by 1e9, falling back to floating point if any value is 1e18 or more.
    """
    scaled_value = f"CAST(TRY_CAST(CAST({value} AS VARCHAR) AS DECIMAL(28, 9)) * 1000000000 AS HUGEINT)"
    return f"""
        CASE WHEN max({value}) < 1e18
        THEN CAST((sum({scaled_value}) + 5000000 * count({value})) // (10000000 * count({value})) AS DOUBLE) / 100
        ELSE round((sum(if({value} < 1e18, 0, {value})) + fsum(if({value} < 1e18, {value}, 0))) / count({value}), 2)
        END"""


MEASURES = f"count(*) AS count, {rounded_mean()} AS avg_val, min(value) AS min_val, max(value) AS max_val"


def rollup(source: str, condition: str = "true") -> str:
    """Return SQL for the daily rollup of `source`, filtered by `condition`."""
    return f"SELECT device_id, dt, {MEASURES} FROM {source} WHERE {IS_VALID_VALUE} AND ({condition}) GROUP BY device_id, dt"


READINGS = f"readings AS ({_select_in_utc('raw_readings', 'ts')})"

SUMMARY = f"summary AS ({_select_in_utc('daily_summary', 'processed_at')})"

RECORDS = f"records AS (SELECT * REPLACE ({time_text('ts')} AS ts) FROM client_records)"

LAUNCHES = rf"""
launches AS (
    SELECT run_id, started_at, lower(coalesce(env, 'dev')) AS env,
           CASE WHEN coalesce(process_date, '') = '' THEN CAST(started_at AS DATE) - 1
                WHEN regexp_full_match(process_date, '\d{{4}}-\d\d-\d\d') THEN TRY_CAST(process_date AS DATE)
           END AS process_date
    FROM ({_select_in_utc("run_launches", "started_at")})
)"""

# Defines `elements` (one row per metrics array element), `requests` (each request with its validation status) and
# `accepted` (the readings from accepted requests).
REQUESTS = rf"""
documents AS (
    SELECT *, CAST(received_at AS DATE) AS dt,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS document
    FROM ({_select_in_utc("ingest_requests", "received_at")})
),
decoded AS (
    SELECT *, if(json_type(document, '$.metrics') = 'ARRAY', json_extract(document, '$.metrics[*]'), NULL) AS metrics
    FROM documents
),
untyped AS (
    SELECT *, element ->> '$.ts' AS ts_text, element ->> '$.value' AS value_text,
           TRY_CAST(element ->> '$.ts' AS DECIMAL(24, 9)) AS epoch
    FROM (
        SELECT batch_id, received_at, dt, unnest(metrics) AS element,
               CAST(generate_subscripts(metrics, 1) - 1 AS INT) AS pos
        FROM decoded
    )
),
elements AS (
    SELECT batch_id, received_at, dt, pos, element,
           CASE WHEN json_type(element, '$.device_id') = 'VARCHAR' THEN element ->> '$.device_id' END AS device_id,
           CASE WHEN json_type(element, '$.ts') = 'VARCHAR' THEN {time_text("ts_text")}
                WHEN epoch >= -62135596800000 AND epoch < 253402300800000
                THEN make_timestamp(CAST(epoch * if(abs(epoch) > 20000000000, 1000, 1000000) AS BIGINT))
           END AS ts,
           CASE WHEN regexp_full_match(value_text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                     AND isfinite(TRY_CAST(value_text AS DOUBLE))
                THEN TRY_CAST(value_text AS DOUBLE)
           END AS value
    FROM untyped
),
requests AS (
    SELECT *, CASE WHEN len(metrics) = 0 THEN 'empty' WHEN len(metrics) = valid THEN 'ok' ELSE 'invalid' END AS status,
           CASE WHEN len(metrics) = valid THEN valid ELSE 0 END AS count
    FROM decoded LEFT JOIN (
        SELECT batch_id, count(*) AS valid FROM elements WHERE {HAS_DEVICE_AND_TS} AND value IS NOT NULL GROUP BY batch_id
    ) USING (batch_id)
),
accepted AS (SELECT * FROM elements WHERE batch_id IN (SELECT batch_id FROM requests WHERE status = 'ok'))"""

# Defines `objects` (all objects, with `dt` set only for lake files) and `files` (lake files only).
FILES = rf"""
objects AS (
    SELECT *, TRY_CAST(regexp_extract(object_key, '^raw/dt=(\d{{4}}-\d\d-\d\d)/', 1) AS DATE) AS dt,
           string_split_regex(content, '\r?\n') AS parts
    FROM ({_select_in_utc("lake_objects", "written_at")})
),
files AS (SELECT * FROM objects WHERE dt IS NOT NULL)"""

# Defines `lines`: every non-blank line in the lake files, with its parsed fields and a `good` validity flag.
LINES = rf"""{FILES},
split_lines AS (
    SELECT *, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS record
    FROM (SELECT object_key, written_at, dt, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM files)
    WHERE NOT regexp_full_match(line, '[ \t]*')
),
typed_lines AS (
    SELECT *, record ->> '$.device_id' AS device_id, {time_text("(record ->> '$.ts')")} AS ts,
           TRY_CAST(record ->> '$.value' AS DOUBLE) AS value
    FROM split_lines
),
lines AS (
    SELECT *, record IS NOT NULL
              AND coalesce(json_type(record, '$.device_id'), 'NULL') IN ('NULL', 'VARCHAR')
              AND (coalesce(json_type(record, '$.ts'), 'NULL') = 'NULL' OR ts IS NOT NULL)
              AND coalesce(json_type(record, '$.value'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AS good
    FROM typed_lines
)"""
