import random
from collections import defaultdict
from functools import cache
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from fleetlake.errors import SettingError
from fleetlake.llm import sharding
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import data_files, make_df

GROUPS_SCHEMA = "key bigint, size bigint"


def optimal_max_shard_size(sizes, num_shards):
    """Return the smallest achievable maximum shard size by trying every split point."""
    prefix_sums = list(accumulate(sizes, initial=0))

    @cache
    def min_max_size(start, remaining_shards):
        if remaining_shards == 1:
            return prefix_sums[-1] - prefix_sums[start]
        return min(
            max(
                prefix_sums[end] - prefix_sums[start],
                min_max_size(end, remaining_shards - 1),
            )
            for end in range(start, len(prefix_sums))
        )

    return min_max_size(0, num_shards)


def compute_shard_sizes(groups, plan):
    shard_sizes = [0] * (len(plan.cuts) + 1)
    for key, size in groups:
        shard_sizes[sum(boundary <= key for boundary in plan.cuts)] += size
    return shard_sizes


@pytest.mark.parametrize("seed", range(8))
def test_plan_is_optimal_contiguous_partition(spark, monkeypatch, seed):
    monkeypatch.setattr(sharding, "NEARBY_GROUPS", 2)
    rng = random.Random(seed)
    num_groups, num_shards = [(200, 7), (150, 2), (12, 12), (3, 5)][seed % 4]
    keys = sorted({rng.getrandbits(60) - 2**59 for _ in range(num_groups)})
    groups = [(key, int(rng.paretovariate(1 + seed // 4 * 9) * 10)) for key in keys]
    plan = sharding.plan_shards(make_df(spark, GROUPS_SCHEMA, groups), num_shards)
    shard_sizes = compute_shard_sizes(groups, plan)
    assert (
        max(shard_sizes)
        == plan.largest
        == optimal_max_shard_size([size for _, size in groups], num_shards)
    )
    assert len(shard_sizes) == min(num_shards, num_groups) and min(shard_sizes) > 0


def test_plan_balances_many_groups_while_collecting_few_totals(spark, monkeypatch):
    collected, original_totals = [], sharding._totals
    monkeypatch.setattr(
        sharding,
        "_totals",
        lambda *args: collected.append(original_totals(*args)) or collected[-1],
    )
    groups_df = spark.range(1_000_003).select(
        xxhash64("id").alias("key"), lit(1).alias("size")
    )
    assert sharding.plan_shards(groups_df, 5).largest == 200_001
    assert sum(map(len, collected)) < 10_000


def test_duplicate_texts_share_a_shard_and_slots_are_contiguous(spark, tmp_path):
    rows = [
        (doc_id, generate_prose(doc_id % 500, 10)) for doc_id in range(600)
    ] + EDGE_CASE_DOCS
    rows += [(doc_id, generate_prose(-1, 10)) for doc_id in range(1000, 1300)] + [
        (2000, generate_prose(0, 20_000))
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "shard", "slot", "size", "_block"
    )
    sharded_df = sharding.shard_documents(docs_df, 12)
    actual = sharded_df.collect()
    shards_by_text = defaultdict(set)
    rows_by_shard = defaultdict(list)
    for row in actual:
        shards_by_text[row.text].add(row.shard)
        rows_by_shard[row.shard].append(row)
    assert len(actual) == len(rows) and sorted(sharded_df.columns) == sorted(
        docs_df.columns
    )
    assert all(
        row["size"] == len((row.text or "").encode()) + 16 and row["_block"] == "mine"
        for row in actual
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert sorted(rows_by_shard) == list(range(12))
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )

    shard_sizes = sorted(
        sum(row["size"] for row in shard_rows) for shard_rows in rows_by_shard.values()
    )
    assert shard_sizes[-3] < sum(shard_sizes[:-2]) / 7.5

    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    slots_per_file = [
        pq.ParquetFile(path).read()["slot"].to_pylist()
        for path in data_files(tmp_path / "shards/shard=3")
    ]
    assert [slot for slots in sorted(slots_per_file) for slot in slots] == list(
        range(len(rows_by_shard[3]))
    )


def test_handles_null_keys_and_sizes(spark):
    df = make_df(
        spark,
        f"doc_id bigint, {GROUPS_SCHEMA}",
        [(1, None, None), (2, None, 0), (3, 5, 2)],
    )
    actual = sharding.assign_shards(df, 2, group=col("key"), size=col("size")).collect()
    assert sorted((row.doc_id, row["size"], row.shard) for row in actual) == [
        (1, 1, 0),
        (2, 1, 0),
        (3, 2, 1),
    ]


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert sharding.shard_documents(make_documents_df(spark, []), 4).collect() == []
    with pytest.raises(SettingError):
        sharding.plan_shards(make_df(spark, GROUPS_SCHEMA, []), 0)
