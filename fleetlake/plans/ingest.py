"""Query plans for the ingest job, its individual steps, and reports on rejected or dropped data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    from_json,
    inline,
    lit,
)

from fleetlake import schemas
from fleetlake.functions import times
from fleetlake.jobs import ingest as jobs
from fleetlake.operators import lines, records, request_health, requests, rollup
from fleetlake.plans import replay, sql_parts
from fleetlake.plans.sql_parts import (
    IS_VALID_VALUE,
    RECORDS,
    REQUESTS,
    HAS_DEVICE_AND_TS,
)
from fleetlake.sources.tables import Tables
from fleetlake.storage import read_parquet, scratch_path


def _load_validated_requests(
    spark: SparkSession, folder: str, *, in_full: bool = False
) -> DataFrame:
    return requests.validate(Tables(spark, folder).requests(), in_full=in_full)


def ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all requests into an empty lake and return the parsed lines, keeping `ts` as the stored string."""
    lake = replay.create_scratch_lake(spark)
    jobs.ingest(Tables(spark, folder).requests(), lake, scratch_path(spark, "receipts"))
    parsed_line = from_json("line", "device_id string, ts string, value double")
    return lake.lines(lake.days()).select(inline(array(parsed_line)), "dt")


INGEST_BATCH_SQL = f"WITH {REQUESTS} SELECT device_id, {sql_parts.format_lake_timestamp('ts')} AS ts, value, dt FROM accepted"


def ingest_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each request's status, logical key and stored reading count."""
    path = scratch_path(spark, "receipts")
    jobs.write_receipts(_load_validated_requests(spark, folder), path)
    return read_parquet(spark, path, schemas.RECEIPTS)


_KEY = """
    printf('raw/dt=%s/metrics-%s-%.8s.jsonl', dt, strftime(received_at, '%Y%m%dT%H%M%SZ'), md5(batch_id))
"""

INGEST_RECEIPTS_SQL = f"""
WITH {REQUESTS}
SELECT batch_id, status, CASE WHEN status = 'ok' THEN {_KEY} END AS key, count FROM requests
"""


def payload_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each request body is a JSON object, whether it has `metrics`, and that array's size."""
    decoded = requests.decode(Tables(spark, folder).requests())
    return decoded.select(
        "batch_id", "is_object", "has_metrics", array_size("metrics").alias("elements")
    )


PAYLOAD_DECODE_SQL = f"""
WITH {REQUESTS}
SELECT batch_id, document IS NOT NULL AS is_object, json_type(document, '$.metrics') IS NOT NULL AS has_metrics,
       CAST(len(metrics) AS INT) AS elements
FROM decoded
"""


def reading_coerce(spark: SparkSession, folder: str) -> DataFrame:
    """Return every element of every request with its fields cast. Missing or invalid fields are null."""
    return requests.flatten(_load_validated_requests(spark, folder)).select(
        "batch_id", "pos", *lines.READING_FIELDS
    )


READING_COERCE_SQL = (
    f"WITH {REQUESTS} SELECT batch_id, pos, device_id, ts, value FROM elements"
)


def batch_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's status and valid reading count. One invalid reading rejects the whole batch."""
    valid_count = coalesce(
        array_size(F.filter("readings", requests.is_valid)), lit(0)
    ).cast("long")
    return _load_validated_requests(spark, folder).select(
        "batch_id", "status", valid_count.alias("valid_readings")
    )


BATCH_VALIDATE_SQL = f"WITH {REQUESTS} SELECT batch_id, status, coalesce(valid, 0) AS valid_readings FROM requests"


def batch_reject_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Return well-formed requests that are rejected for having no readings."""
    return (
        _load_validated_requests(spark, folder)
        .filter(col("status") == requests.EMPTY)
        .select("batch_id", "received_at")
    )


BATCH_REJECT_EMPTY_SQL = (
    f"WITH {REQUESTS} SELECT batch_id, received_at FROM requests WHERE status = 'empty'"
)


def batch_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Explode accepted requests into one row per reading, with its position in the request."""
    return requests.accepted_readings(_load_validated_requests(spark, folder)).drop(
        "received_at"
    )


BATCH_FLATTEN_SQL = (
    f"WITH {REQUESTS} SELECT batch_id, pos, device_id, ts, value, dt FROM accepted"
)


def reading_project(spark: SparkSession, folder: str) -> DataFrame:
    """Select the three schema fields of each accepted reading, dropping any extra fields."""
    return requests.accepted_readings(_load_validated_requests(spark, folder)).select(
        *lines.READING_FIELDS
    )


READING_PROJECT_SQL = f"WITH {REQUESTS} SELECT device_id, ts, value FROM accepted"


def ts_normalize_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Return each log record's original timestamp and its normalized UTC form, which is null if unparseable."""
    parsed_records = records.with_parsed_timestamp(Tables(spark, folder).records())
    return parsed_records.select(
        "record_id",
        col("ts").alias("sent"),
        times.format_iso_timestamp("instant").alias("stored"),
    )


TS_NORMALIZE_UTC_SQL = f"""
SELECT record_id, ts AS sent, {sql_parts.format_lake_timestamp(sql_parts.time_text("ts"))} AS stored FROM client_records
"""


def arrival_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's partition value, which is its UTC arrival date."""
    return (
        Tables(spark, folder)
        .requests()
        .select("batch_id", requests.arrival_day().alias("dt"))
    )


ARRIVAL_DAY_SQL = f"WITH {REQUESTS} SELECT batch_id, dt FROM documents"


def batch_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the logical object key assigned to each request if it is accepted."""
    return (
        Tables(spark, folder)
        .requests()
        .select("batch_id", requests.batch_key().alias("key"))
    )


BATCH_KEY_SQL = f"WITH {REQUESTS} SELECT batch_id, {_KEY} AS key FROM documents"


def jsonl_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each accepted reading to the JSON line stored in the lake."""
    readings = requests.accepted_readings(_load_validated_requests(spark, folder))
    return readings.select("batch_id", "pos", lines.encode_line().alias("line"))


def client_records_import(
    spark: SparkSession, folder: str, load_day: date = replay.DEFAULT_NOW.date()
) -> DataFrame:
    """Import the gateway log into an empty lake and return each record's outcome and stored fields."""
    gateway_log = Tables(spark, folder).records()
    quarantine_path = scratch_path(spark, "quarantine")
    imported_df = jobs.import_records(
        gateway_log, replay.create_scratch_lake(spark), load_day, quarantine_path
    )
    quarantined_df = read_parquet(
        spark, quarantine_path, "record_id bigint, outcome string"
    )
    stored_df = imported_df.select("record_id", "outcome", *lines.stored_fields())
    return stored_df.unionByName(quarantined_df, allowMissingColumns=True)


CLIENT_RECORDS_IMPORT_SQL = f"""
WITH {RECORDS},
judged AS (
    SELECT *, CASE WHEN device_id IS NULL THEN 'bad_device_id' WHEN ts IS NULL THEN 'bad_ts'
                   WHEN isfinite(value) THEN 'stored' ELSE 'bad_value' END AS outcome
    FROM records
)
SELECT record_id, outcome, device_id, {sql_parts.format_lake_timestamp("ts")} AS ts, value FROM judged WHERE outcome = 'stored'
UNION ALL
SELECT record_id, outcome, NULL, NULL, NULL FROM judged WHERE outcome <> 'stored'
"""


def validation_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rejected requests, then read back their validation errors by reading and field."""
    quarantine_path = scratch_path(spark, "quarantine")
    jobs.quarantine_rejected(Tables(spark, folder).requests(), quarantine_path)
    return request_health.explode_errors(
        read_parquet(spark, quarantine_path, schemas.REJECTED_REQUESTS)
    )


VALIDATION_ERRORS_SQL = f"""
WITH {REQUESTS},
checks AS (
    SELECT batch_id, pos, element, unnest(['device_id', 'ts', 'value']) AS field,
           unnest([device_id IS NULL, ts IS NULL, value IS NULL]) AS failed
    FROM elements WHERE json_type(element) = 'OBJECT'
)
SELECT batch_id, CAST(NULL AS INT) AS pos, if(document IS NULL, 'body', 'metrics') AS field,
       CASE WHEN document IS NOT NULL AND json_type(document, '$.metrics') IS NULL THEN 'missing'
            WHEN len(metrics) = 0 THEN 'empty' ELSE 'invalid' END AS error
FROM decoded WHERE coalesce(len(metrics), 0) = 0
UNION ALL
SELECT batch_id, pos, 'reading', 'invalid' FROM elements WHERE json_type(element) IS DISTINCT FROM 'OBJECT'
UNION ALL
SELECT batch_id, pos, field, if(list_contains(json_keys(element), field), 'invalid', 'missing') FROM checks WHERE failed
"""


def rejected_readings_salvage(spark: SparkSession, folder: str) -> DataFrame:
    """Write the valid readings from rejected batches to a separate lake and return them."""
    lineage_path = scratch_path(spark, "origins")
    jobs.salvage_valid_readings(
        Tables(spark, folder).requests(),
        replay.create_scratch_lake(spark),
        lineage_path,
    )
    return read_parquet(spark, lineage_path, schemas.RAW_WITH_LINEAGE)


REJECTED_READINGS_SALVAGE_SQL = f"""
WITH {REQUESTS}
SELECT batch_id, pos, device_id, ts, value, dt FROM elements
WHERE {HAS_DEVICE_AND_TS} AND value IS NOT NULL AND batch_id IN (SELECT batch_id FROM requests WHERE status = 'invalid')
"""


def unknown_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the unknown fields that ingest silently drops, with their types and first and last seen times."""
    return request_health.unknown_field_stats(
        _load_validated_requests(spark, folder, in_full=True)
    )


UNKNOWN_FIELD_CENSUS_SQL = f"""
WITH {REQUESTS}
SELECT entry.key AS field,
       CASE WHEN entry.type = 'VARCHAR' THEN 'string' WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(entry.type) END AS json_type,
       count(*) AS readings, count(DISTINCT batch_id) AS requests, count(DISTINCT device_id) AS devices,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM accepted, json_each(element) AS entry
WHERE entry.key NOT IN ('device_id', 'ts', 'value')
GROUP BY ALL
"""


def resent_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Find accepted requests that duplicate an earlier body and are therefore double-counted in the summary."""
    return request_health.find_duplicate_batches(Tables(spark, folder).requests())


RESENT_BATCHES_SQL = f"""
WITH {REQUESTS}
SELECT batch_id, first(batch_id) OVER sends AS first_batch_id, row_number() OVER sends - 1 AS copy_no,
       (epoch_us(received_at) - epoch_us(first(received_at) OVER sends)) / 1e6 AS delay_seconds,
       dt <> first(dt) OVER sends AS other_day, count AS readings
FROM requests WHERE status = 'ok'
WINDOW sends AS (PARTITION BY body ORDER BY received_at, batch_id)
QUALIFY copy_no > 0
"""


def device_clock_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each device's clock skew plus delivery latency from the arrival times of its readings."""
    return request_health.clock_offsets(_load_validated_requests(spark, folder))


DEVICE_CLOCK_OFFSET_SQL = f"""
WITH {REQUESTS},
offsets AS (SELECT device_id, epoch_us(received_at) - epoch_us(ts) AS micros FROM accepted)
SELECT device_id, count(*) AS readings, count(*) FILTER (micros < 0) AS future_readings,
       min(micros) / 1e6 AS min_offset, median(micros) / 1e6 AS median_offset, max(micros) / 1e6 AS max_offset
FROM offsets GROUP BY device_id
"""


def rollup_status_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each device's daily average with and without error-status readings. Ingest drops the status field."""
    return rollup.error_status_impact(
        _load_validated_requests(spark, folder, in_full=True)
    )


ROLLUP_STATUS_EFFECT_SQL = f"""
WITH {REQUESTS},
flagged AS (SELECT *, coalesce((element ->> '$.status') = 'error', false) AS is_error FROM accepted WHERE {IS_VALID_VALUE})
SELECT device_id, dt, count(*) AS count, {sql_parts.rounded_mean()} AS avg_val,
       count(*) FILTER (is_error) AS error_count,
       {sql_parts.rounded_mean("if(is_error, NULL, value)")} AS avg_without_errors
FROM flagged GROUP BY device_id, dt
"""
