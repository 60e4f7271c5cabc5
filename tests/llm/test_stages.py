import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from fleetlake.errors import SettingError
from fleetlake.llm.stages import run_stages, count_stage_rows


def write_input_tables(spark, tables_dir, num_rows):
    spark.range(num_rows).toDF("doc_id").write.mode("overwrite").parquet(
        f"{tables_dir}/documents.parquet"
    )
    return str(tables_dir)


def keep_even(spark, docs, tables):
    return docs.filter("doc_id % 2 = 0")


def keep_small(spark, docs, tables):
    return docs.filter("doc_id < 5")


def fail_while_writing(spark, docs, tables):
    return docs.filter(assert_true(col("doc_id") < 8).isNull())


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    tables = write_input_tables(spark, tmp_path, 10)
    checkpoint_dir = str(tmp_path / "stages")
    failing_stages = [("even", keep_even), ("small", fail_while_writing)]
    with pytest.raises(PySparkException):
        run_stages(spark, failing_stages, tables, checkpoint_dir)
    assert count_stage_rows(spark, failing_stages, checkpoint_dir) == {"even": 5}

    resumed_stages = [("even", fail_while_writing), ("small", keep_small)]
    assert sorted(
        run_stages(spark, resumed_stages, tables, checkpoint_dir).collect()
    ) == [(0,), (2,), (4,)]
    assert count_stage_rows(spark, resumed_stages, checkpoint_dir) == {
        "even": 5,
        "small": 3,
    }


def test_rejects_checkpoints_from_different_stages_or_input(spark, tmp_path):
    tables = write_input_tables(spark, tmp_path, 10)
    checkpoint_dir = str(tmp_path / "stages")
    run_stages(spark, [("even", keep_even)], tables, checkpoint_dir)
    with pytest.raises(SettingError, match="other documents or stages"):
        run_stages(
            spark, [("small", keep_small), ("even", keep_even)], tables, checkpoint_dir
        )
    with pytest.raises(SettingError, match="other documents or stages"):
        run_stages(
            spark,
            [("even", keep_even)],
            write_input_tables(spark, tmp_path, 20),
            checkpoint_dir,
        )


def test_rejects_duplicate_stage_names(spark, tmp_path):
    with pytest.raises(SettingError, match="different names"):
        run_stages(
            spark,
            [("keep", keep_even), ("keep", keep_small)],
            write_input_tables(spark, tmp_path, 1),
            f"{tmp_path}/stages",
        )
