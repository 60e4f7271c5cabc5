"""Batch jobs that ingest readings into a lake."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from fleetlake.operators import records as record_ops
from fleetlake.operators import request_health
from fleetlake.operators import requests as request_ops
from fleetlake.operators.lines import DEFAULT_PREFIX
from fleetlake.sources.lake import Lake
from fleetlake.sources.publishing import Publisher
from fleetlake.storage import configure_append, cached


def ingest(
    requests: DataFrame, lake: Lake, receipts_path: str, origins_path: str | None = None
) -> None:
    """Append the accepted requests' readings to the lake, then a receipt for every request to a Parquet table.

    The job name is derived from the request ids and arrival times, so a rerun on the same requests recovers from a
    crash without writing duplicates. A body resent under a new `batch_id` is ingested again.
    """
    digest = F.sum(xxhash64("batch_id", "received_at").cast("decimal(38,0)"))
    count, checksum = requests.agg(F.count("*"), digest).first()
    publisher = Publisher(lake.spark, lake.path)
    store_requests(
        requests,
        lake,
        receipts_path,
        origins_path,
        publisher,
        f"requests_{count}_{checksum}",
    )


def store_requests(
    requests: DataFrame,
    lake: Lake,
    receipts_path: str,
    origins_path: str | None,
    publisher: Publisher,
    name: str,
) -> None:
    """Publish the readings and receipts of `requests` under `name`, parsing each body once.

    A storage error fails the job. Receipts are written last, so an 'ok' receipt guarantees that its readings are
    stored. Lake lines do not record their source request; set `origins_path` to write that lineage to a Parquet table.
    """
    validated = request_ops.validate(requests).select(
        "batch_id", "received_at", "dt", "status", "count", "readings"
    )
    with cached(validated):
        readings = request_ops.accepted_readings(validated).drop("received_at")
        writers = {lake.path: lake.reading_writer(readings).save}
        if origins_path:
            writers[origins_path] = readings.write.partitionBy("dt").parquet
        writers[receipts_path] = request_ops.receipts(
            validated, lake.prefix
        ).write.parquet
        publisher.publish(name, writers)


def write_receipts(
    validated: DataFrame, path: str, prefix: str = DEFAULT_PREFIX
) -> None:
    """Append a receipt for each validated request to a Parquet table."""
    configure_append(request_ops.receipts(validated, prefix).write).parquet(path)


def quarantine_rejected(requests: DataFrame, quarantine_path: str) -> None:
    """Append the rejected requests, with their bodies and a list of their `faults`, to a Parquet table."""
    configure_append(
        request_health.get_rejected_requests(request_ops.validate(requests)).write
    ).parquet(quarantine_path)


def salvage_valid_readings(
    requests: DataFrame, recovery_lake: Lake, origins_path: str
) -> None:
    """Append to `recovery_lake` the valid readings of requests that were rejected because of other readings.

    Lake lines carry no lineage, so the same readings are also written to a Parquet table at `origins_path`
    with their `batch_id` and `pos`.
    """
    with cached(
        request_health.get_recoverable_readings(request_ops.validate(requests))
    ) as readings:
        recovery_lake.append(readings)
        configure_append(readings.write).parquet(origins_path)


def import_records(
    records: DataFrame, lake: Lake, load_day: date, quarantine_path: str
) -> DataFrame:
    """Append valid gateway log records to the lake under `load_day`, and invalid ones to a Parquet quarantine table.

    Unlike a request, a log is validated record by record. Returns the records that were stored.
    """
    validated = record_ops.with_import_outcome(records)
    is_valid = col("outcome") == record_ops.STORED
    stored = (
        validated.filter(is_valid)
        .withColumns({"ts": col("instant"), "dt": lit(load_day)})
        .drop("instant")
    )
    lake.append(stored)
    configure_append(validated.filter(~is_valid).drop("instant").write).parquet(
        quarantine_path
    )
    return stored
