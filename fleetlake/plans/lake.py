"""Query plans for writing, reading and maintaining the data lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from fleetlake.days import PLACEHOLDER_DAY, day_range
from fleetlake.jobs import maintenance
from fleetlake.operators import lake_health
from fleetlake.operators.lines import explode_lines, object_lines, parse_lines
from fleetlake.plans import replay
from fleetlake.plans.replay import FIRST_DAY, LAST_DAY
from fleetlake.plans.sql_parts import FILES, LINES, READINGS, SUMMARY, time_text
from fleetlake.sources.lake import Lake
from fleetlake.sources.raw import RawTable
from fleetlake.sources.tables import Tables
from fleetlake.storage import local_frame, scratch_path

WEEK_START = date(2024, 1, 10)
WEEK_END = date(2024, 1, 16)


def _load_lake(spark: SparkSession, folder: str) -> Lake:
    return replay.restore_lake(Tables(spark, folder).files())


def raw_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write all raw readings as JSON Lines and read them back. JSON has no NaN or infinity, so those become null."""
    lake = replay.create_scratch_lake(spark)
    lake.append(Tables(spark, folder).readings())
    return lake.read(lake.days())


RAW_SINK_SQL = f"WITH {READINGS} SELECT device_id, ts, if(isfinite(value), value, NULL) AS value, dt FROM readings"


def raw_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lake partitions into a typed DataFrame, skipping malformed lines."""
    lake = _load_lake(spark, folder)
    return lake.read(lake.days(), skip_bad_lines=True)


RAW_SCAN_SQL = f"WITH {LINES} SELECT device_id, ts, value, dt FROM lines WHERE good"


def raw_range_scan(
    spark: SparkSession, folder: str, first: date = WEEK_START, last: date = WEEK_END
) -> DataFrame:
    """Read a date range from the lake, scanning only those partitions. A malformed line in them fails the read."""
    days = day_range(first, last)
    return _load_lake(spark, folder).read(days)


RAW_RANGE_SCAN_SQL = f"{RAW_SCAN_SQL} AND dt BETWEEN '{WEEK_START}' AND '{WEEK_END}'"


def require_partition_filter(
    spark: SparkSession,
    folder: str,
    first: date | None = FIRST_DAY,
    last: date | None = LAST_DAY,
) -> DataFrame:
    """Read the typed raw table for a date range. An open-ended range raises `UnboundedReadError`."""
    return RawTable(Tables(spark, folder).readings()).read(day_range(first, last))


REQUIRE_PARTITION_FILTER_SQL = f"""
WITH {READINGS} SELECT * FROM readings WHERE dt BETWEEN '{FIRST_DAY}' AND '{LAST_DAY}'
"""


def raw_partition_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Discover date partitions from the lake's directory names and count the lines in each."""
    lake = _load_lake(spark, folder)
    return lake.lines(lake.days()).groupBy("dt").agg(count("*").alias("lines"))


RAW_PARTITION_DISCOVERY_SQL = (
    f"WITH {LINES} SELECT dt, count(*) AS lines FROM lines GROUP BY dt"
)


def raw_empty_lake(
    spark: SparkSession, folder: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Count readings per requested day in an empty lake and a populated one. Days without files have zero counts."""
    days = sorted({PLACEHOLDER_DAY, *day_range(first, last)})
    days_df = local_frame(spark, [{"dt": day} for day in days], "dt date")

    def count_by_day(lake_name: str, lake: Lake) -> DataFrame:
        grouped = lake.read(days, skip_bad_lines=True).groupBy("dt")
        counts = grouped.agg(
            count("*").alias("readings"),
            count_if(col("ts").isNull()).alias("without_ts"),
        )
        return (
            days_df.join(counts, "dt", "left")
            .fillna(0)
            .select(lit(lake_name).alias("lake"), "*")
        )

    return count_by_day("empty", replay.create_scratch_lake(spark)).unionByName(
        count_by_day("loaded", _load_lake(spark, folder))
    )


RAW_EMPTY_LAKE_SQL = f"""
WITH {LINES},
asked AS (
    SELECT unnest(['empty', 'loaded']) AS lake, CAST(day AS DATE) AS dt
    FROM (
        SELECT unnest(generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY)) AS day
        UNION ALL SELECT DATE '{PLACEHOLDER_DAY}'
    )
)
SELECT lake, dt, count(line) AS readings, count(line) - count(ts) AS without_ts
FROM asked LEFT JOIN (SELECT *, 'loaded' AS lake FROM lines WHERE good) USING (lake, dt)
GROUP BY lake, dt
"""


def raw_schema_infer(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the raw table's schema from all well-formed lines in the lake."""
    return lake_health.infer_schema(explode_lines(Tables(spark, folder).files()))


RAW_SCHEMA_INFER_SQL = f"""
WITH {LINES},
kinds AS (
    SELECT entry.key AS field,
           CASE WHEN entry.type IN ('BIGINT', 'UBIGINT')
                THEN if(TRY_CAST(entry.value ->> '$' AS BIGINT) IS NULL, 'double', 'bigint')
                WHEN entry.type = 'VARCHAR' THEN if({time_text("(entry.value ->> '$')")} IS NULL, 'string', 'timestamp')
                WHEN entry.type = 'OBJECT' THEN 'struct'
                WHEN entry.type <> 'NULL' THEN lower(entry.type)
           END AS kind
    FROM lines, json_each(record) AS entry
    WHERE good AND entry.key <> 'dt'
)
SELECT field, CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
                   WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string' END AS data_type
FROM kinds GROUP BY field
UNION ALL SELECT 'dt', 'date'
"""


def lake_partition_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Report file counts, sizes, and well-formed and malformed line counts for each lake partition."""
    return lake_health.partition_inventory(object_lines(Tables(spark, folder).files()))


LAKE_PARTITION_INVENTORY_SQL = f"""
WITH {LINES},
per_file AS (
    SELECT object_key, count(*) FILTER (good) AS good, count(*) FILTER (NOT good) AS bad FROM lines GROUP BY ALL
)
SELECT dt, count(*) AS files, count(*) - count(good) AS empty_files,
       CAST(sum(strlen(content)) AS BIGINT) AS total_bytes, max(strlen(content)) AS largest_file_bytes,
       CAST(coalesce(sum(good), 0) AS BIGINT) AS good_lines, CAST(coalesce(sum(bad), 0) AS BIGINT) AS bad_lines,
       max(written_at) AS last_written_at
FROM files LEFT JOIN per_file USING (object_key)
GROUP BY dt
"""


def lake_object_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find objects that are outside the raw table's partitions, misnamed, in the wrong partition, or empty."""
    return lake_health.audit_objects(
        lake_health.with_line_counts(Tables(spark, folder).objects())
    )


LAKE_OBJECT_AUDIT_SQL = rf"""
WITH {FILES}
SELECT object_key,
       CASE WHEN NOT starts_with(object_key, 'raw/') THEN 'outside_prefix'
            WHEN dt IS NULL THEN 'bad_partition'
            WHEN NOT regexp_full_match(substr(object_key, 19), 'metrics-\d{{8}}T\d{{6}}Z-[0-9a-f]{{8}}\.jsonl')
            THEN 'foreign_name'
            WHEN substr(object_key, 27, 8) <> strftime(dt, '%Y%m%d') THEN 'wrong_day'
            WHEN line_count = 0 THEN 'empty'
       END AS finding,
       line_count
FROM (SELECT *, len([part FOR part IN parts IF NOT regexp_full_match(part, '[ \t]*')]) AS line_count FROM objects)
WHERE finding IS NOT NULL
"""


def lake_bad_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write a copy of the lake without malformed lines and return the quarantined lines."""
    lines = object_lines(Tables(spark, folder).files())
    clean_lake = replay.create_scratch_lake(spark)
    return maintenance.quarantine_bad_lines(
        lines, clean_lake, scratch_path(spark, "quarantine")
    ).read()


LAKE_BAD_LINE_QUARANTINE_SQL = (
    f"WITH {LINES} SELECT object_key, line_no, dt, line FROM lines WHERE NOT good"
)


def lake_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the lake into a few large files per partition and read the lines back."""
    target = replay.create_scratch_lake(spark)
    maintenance.compact(explode_lines(Tables(spark, folder).files()), target)
    return target.lines(target.days())


LAKE_COMPACTION_SQL = f"WITH {LINES} SELECT dt, line FROM split_lines"


def summary_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each day's summary is up to date with the lake's files."""
    files = Tables(spark, folder).files()
    return lake_health.check_freshness(files, Tables(spark, folder).summary())


SUMMARY_FRESHNESS_SQL = f"""
WITH {FILES}, {SUMMARY},
processed AS (SELECT dt, count(*) AS summary_rows, max(processed_at) AS last_processed_at FROM summary GROUP BY dt),
days AS (
    SELECT dt, count(object_key) AS files, coalesce(max(summary_rows), 0) AS summary_rows,
           max(written_at) AS last_written_at, max(last_processed_at) AS last_processed_at,
           count(object_key) FILTER (last_processed_at IS NULL OR written_at > last_processed_at) AS pending_files
    FROM files FULL JOIN processed USING (dt) GROUP BY dt
)
SELECT *, CASE WHEN files = 0 THEN 'no_files' WHEN summary_rows = 0 THEN 'missing'
               WHEN pending_files > 0 THEN 'stale' ELSE 'fresh' END AS state
FROM days
"""


def gateway_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of devices that share gateways, directly or transitively."""
    readings = parse_lines(explode_lines(Tables(spark, folder).files())).select(
        "object_key", "reading.device_id"
    )
    return lake_health.find_gateway_groups(readings, "object_key")
