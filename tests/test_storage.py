from types import SimpleNamespace

import pytest

from fleetlake import storage
from fleetlake.errors import SettingError


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(5), "numbers")
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_only_materialized_tables_can_be_dropped(spark):
    materialized_df = storage.materialize(spark.range(5), "numbers")
    path = materialized_df.inputFiles()[0]
    with pytest.raises(KeyError):
        storage.drop_materialized(spark.read.parquet(path))
    storage.drop_materialized(materialized_df)
    assert not storage.exists(spark, path)


def test_dataframe_of_unknown_size_is_not_considered_small(spark):
    assert not storage.is_smaller_than(spark.range(10**12), 2**20)


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_unsorted_writer_does_not_modify_session_config(spark, tmp_path):
    writer = storage.unsorted_writer(spark.range(5))
    assert spark.conf.get(storage.OPEN_FILES_SETTING, None) is None
    writer.parquet(str(tmp_path / "numbers"))
    assert spark.read.parquet(str(tmp_path / "numbers")).count() == 5


def test_unsorted_writer_copies_all_but_application_level_configs(spark, tmp_path):
    # A micro-batch session keeps the original JVM options, whereas a new session also includes those Spark adds.
    session = spark.newSession()
    reject_core_confs_key = "spark.sql.legacy.setCommandRejectsSparkCoreConfs"
    session.conf.set(reject_core_confs_key, "false")
    session.conf.set("spark.executor.extraJavaOptions", "-Xss4m")
    session.conf.unset(reject_core_confs_key)
    session.conf.set("spark.sql.files.maxRecordsPerFile", "1")
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    storage.unsorted_writer(session.range(5, numPartitions=1)).json(
        str(tmp_path / "numbers")
    )
    assert [path.suffix for path in (tmp_path / "numbers").glob("[!.]*")] == [
        ".json"
    ] * 5
