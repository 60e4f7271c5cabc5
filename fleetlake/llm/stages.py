"""Run a corpus pipeline with a checkpoint after each stage, so an interrupted run loses only the current stage."""

from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from fleetlake import storage
from fleetlake.errors import SettingError
from fleetlake.llm.queries import read_table

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_RUN_MARKER_PREFIX = "_run-"


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], tables_dir: str, output_dir: str
) -> DataFrame:
    """Apply `stages` in order to the `documents` table in `tables_dir`, writing each output to `output_dir/<name>`.

    Each output is published with a single move once it is complete, and stages whose output exists are skipped.
    Raises `SettingError` if `output_dir` was initialized with different document files or stage names. Changes to
    labels or stage settings are not detected, so use a new directory after those too.
    """
    docs_df = read_table(spark, tables_dir, "documents")
    stage_names = [name for name, _ in stages]
    if len(set(stage_names)) < len(stage_names):
        raise SettingError(f"stages need different names, not {stage_names}")
    input_stats = storage.count_files_and_bytes(
        spark, f"{tables_dir}/documents.parquet"
    )
    _claim_output_folder(
        spark,
        output_dir,
        repr((stage_names, input_stats, sorted(docs_df.inputFiles()))),
    )
    for name, stage in stages:
        if not storage.exists(spark, f"{output_dir}/{name}"):
            _publish(stage(spark, docs_df, tables_dir), output_dir, name)
        docs_df = spark.read.parquet(f"{output_dir}/{name}")
    return docs_df


def count_stage_rows(
    spark: SparkSession, stages: Sequence[Stage], output_dir: str
) -> dict[str, int]:
    """Return the output row count of each completed stage, in stage order."""
    completed = storage.list_child_names(spark, output_dir)
    return {
        name: spark.read.parquet(f"{output_dir}/{name}").count()
        for name, _ in stages
        if name in completed
    }


def _claim_output_folder(
    spark: SparkSession, output_dir: str, run_signature: str
) -> None:
    marker = _RUN_MARKER_PREFIX + sha256(run_signature.encode()).hexdigest()
    existing_markers = [
        name
        for name in storage.list_child_names(spark, output_dir)
        if name.startswith(_RUN_MARKER_PREFIX)
    ]
    if not existing_markers:
        storage.write_bytes(spark, f"{output_dir}/{marker}", b"")
    elif existing_markers != [marker]:
        raise SettingError(
            f"{output_dir} holds the results of other documents or stages"
        )


def _publish(df: DataFrame, output_dir: str, name: str) -> None:
    staging_dir = storage.WorkFolder(df.sparkSession, output_dir, "unfinished")
    try:
        df.write.parquet(f"{staging_dir.path}/{name}")
        storage.move(
            df.sparkSession, f"{staging_dir.path}/{name}", f"{output_dir}/{name}"
        )
    finally:
        staging_dir.remove()
