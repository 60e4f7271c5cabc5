"""Lake health reports: file inventory, object audits and summary freshness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    every,
    explode,
    expr,
    lit,
    lower,
    regexp_extract,
    schema_of_variant,
    substring_index,
    transform_values,
    translate,
    when,
)

from fleetlake import storage
from fleetlake.functions import times
from fleetlake.functions.oversized_json import prune_json
from fleetlake.operators import lines as line_format
from fleetlake.operators.components import connected_components
from fleetlake.operators.lookups import look_up
from fleetlake.operators.parsing import with_json_views, with_pushdown_barrier

_SERVICE_FILE_PATTERN = r"^dt=[^/]*/metrics-(\d{8})T\d{6}Z-[0-9a-f]{8}\.jsonl\z"
_SPARK_FILE_PATTERN = r"^dt=[^/]*/part-\d+-[0-9a-f-]{36}[.-]c\d+\.(json|txt)\z"


def partition_inventory(lines_df: DataFrame) -> DataFrame:
    """Count files, bytes, and valid and invalid lines per partition, in one pass over the lake files' lines."""
    file_stats_df = (
        line_format.parse_lines(lines_df)
        .groupBy("dt", "object_key", "written_at", "bytes")
        .agg(
            count_if(line_format.is_filled(col("line"))).alias("filled"),
            count_if(line_format.is_valid_line()).alias("good"),
        )
    )
    return file_stats_df.groupBy("dt").agg(
        count("*").alias("files"),
        count_if(col("filled") == 0).alias("empty_files"),
        F.sum("bytes").alias("total_bytes"),
        F.max("bytes").alias("largest_file_bytes"),
        F.sum("good").alias("good_lines"),
        (F.sum("filled") - F.sum("good")).alias("bad_lines"),
        F.max("written_at").alias("last_written_at"),
    )


def with_line_counts(objects_df: DataFrame) -> DataFrame:
    """Replace each object's `content` with its `line_count`, excluding blank lines."""
    line_count = array_size(
        F.filter(line_format.split_content(), line_format.is_filled)
    ).cast("long")
    return with_pushdown_barrier(objects_df, "line_count", line_count).drop("content")


def audit_objects(
    objects_df: DataFrame,
    prefix: str = line_format.DEFAULT_PREFIX,
    *,
    own_names: bool = False
) -> DataFrame:
    """Return objects that add nothing to the raw table or violate the file-per-request naming convention.

    The input must have a `line_count` column. `finding` is the first check that the object fails.
    With `own_names`, the file names written by this library are also accepted.
    """
    relative_key = line_format.relative_key(prefix)
    partition_day = line_format.parse_partition_day(prefix)
    compact_day = translate(partition_day.cast("string"), "-", "")
    is_allowed_spark_file = lit(own_names) & relative_key.rlike(_SPARK_FILE_PATTERN)
    filename_day = when(is_allowed_spark_file, compact_day).otherwise(
        regexp_extract(relative_key, _SERVICE_FILE_PATTERN, 1)
    )
    finding = (
        when(relative_key.isNull(), "outside_prefix")
        .when(partition_day.isNull(), "bad_partition")
        .when(filename_day == "", "foreign_name")
        .when(filename_day != compact_day, "wrong_day")
        .when(col("line_count") == 0, "empty")
    )
    return objects_df.select(
        "object_key", finding.alias("finding"), "line_count"
    ).filter(col("finding").isNotNull())


def check_freshness(files_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Report, per day, whether the summary was last written after all of that day's files landed."""
    summary_stats_df = storage.materialize(
        summary_df.groupBy("dt").agg(
            count("*").alias("summary_rows"),
            F.max("processed_at").alias("last_processed_at"),
        ),
        "processed-days",
    )
    is_pending = coalesce(col("written_at") > col("last_processed_at"), lit(True))
    file_stats_df = (
        look_up(files_df.select("dt", "written_at"), summary_stats_df, ["dt"], "left")
        .groupBy("dt")
        .agg(
            count("*").alias("files"),
            F.max("written_at").alias("last_written_at"),
            count_if(is_pending).alias("pending_files"),
        )
    )
    state = (
        when(col("files") == 0, "no_files")
        .when(col("summary_rows") == 0, "missing")
        .when(col("pending_files") > 0, "stale")
        .otherwise("fresh")
    )
    return (
        file_stats_df.join(summary_stats_df, "dt", "full")
        .fillna(0, ["files", "summary_rows", "pending_files"])
        .select(
            "dt",
            "files",
            "summary_rows",
            "last_written_at",
            "last_processed_at",
            "pending_files",
        )
        .withColumn("state", state)
    )


def _narrowest_type(value: Column) -> Column:
    """Return the narrowest column type that can hold a JSON value, or null for JSON null."""
    variant_type = schema_of_variant(value)
    is_timestamp = times.parse_iso_micros(value.cast("string")).isNotNull()
    return (
        when(
            variant_type == "STRING",
            when(is_timestamp, "timestamp").otherwise("string"),
        )
        .when(variant_type.startswith("DECIMAL"), "double")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "struct")
        .when(variant_type != "VOID", lower(variant_type))
    )


def infer_schema(lines_df: DataFrame) -> DataFrame:
    """Infer the raw table's schema as `(field, data_type)` rows from all valid lines, plus the partition column `dt`.

    Integers mixed with other numbers widen to double. Other mixed types and all-null fields fall back to string.
    Spark's built-in inference would pick up fields from invalid lines and treat bare dates and years as timestamps.
    """
    valid_df = line_format.parse_lines(lines_df).filter(line_format.is_valid_line())
    # Fast path: the types of a typical canonical line are known without JSON parsing.
    has_default_types = (
        col("is_plain")
        & ~times.has_date_prefix(col("reading.device_id"))
        & substring_index("line", ":", -1).contains(".")
    )
    to_parse_df = valid_df.withColumn("other", when(~has_default_types, col("line")))
    parsed_df = with_json_views(
        to_parse_df,
        "other",
        lambda line: prune_json(line, 1, line_format.READING_FIELDS),
        fields="map<string, variant>",
    )
    field_types = coalesce(
        transform_values("fields", lambda _, value: _narrowest_type(value)),
        expr("map('device_id', 'string', 'ts', 'timestamp', 'value', 'double')"),
    )
    observed_types_df = parsed_df.select(
        explode(field_types).alias("field", "type")
    ).filter(col("field") != "dt")
    data_type = (
        when(count("type") == 1, F.min("type"))
        .when(every(col("type").isin("bigint", "double")), "double")
        .otherwise("string")
    )
    partition_field_df = storage.local_frame(
        lines_df.sparkSession,
        [{"field": "dt", "data_type": dict(lines_df.dtypes)["dt"]}],
        "field string, data_type string",
    )
    return (
        observed_types_df.distinct()
        .groupBy("field")
        .agg(data_type.alias("data_type"))
        .unionByName(partition_field_df)
    )


def find_gateway_groups(readings_df: DataFrame, request_col: str) -> DataFrame:
    """Group devices that share gateways, i.e. are connected directly or transitively by appearing in the same request.

    `request_col` identifies the request: `batch_id` in the origins stored by ingest, or `object_key` in a lake
    with one file per request. Each device is linked to the smallest id in its request rather than to every other
    device, which yields the same connected components with one edge per device.
    """
    with_id_df = readings_df.select(request_col, "device_id").filter(
        col("device_id") != ""
    )
    members_df = storage.materialize(with_id_df.distinct(), "members")
    hubs_df = storage.materialize(
        members_df.groupBy(request_col).agg(F.min("device_id").alias("hub")), "hubs"
    )
    edges_df = look_up(members_df, hubs_df, [request_col]).select("hub", "device_id")
    components_df = connected_components(edges_df)
    groups_df = components_df.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return look_up(
        components_df, storage.materialize(groups_df, "groups"), ["component"]
    ).select(col("node").alias("device_id"), "group_id", "group_size")
