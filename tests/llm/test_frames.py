from collections import Counter

import pytest
from pyspark.sql.functions import lit

from fleetlake.llm import packing, queries, sharding
from fleetlake.llm.frames import MAX_ROWS_PER_ID, estimate_task_count, with_hot_id_salt
from fleetlake.llm.tokens import get_tokenizer_path
from fleetlake.settings import MAX_BROADCAST_BYTES
from tests.support import make_df

HOT_KEY_ROWS = [(1, "the same row")] * 1000 + [(None, None)] * (MAX_ROWS_PER_ID + 1)
NORMAL_ROWS = [(2, "often but not too often")] * MAX_ROWS_PER_ID + [(3, "alone")]


@pytest.fixture
def docs(spark):
    return make_df(spark, "doc_id bigint, text string", HOT_KEY_ROWS + NORMAL_ROWS)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_only_hot_ids_are_salted(docs, setting, broadcast_bytes):
    setting(MAX_BROADCAST_BYTES.key, broadcast_bytes)
    result = with_hot_id_salt(docs, "doc_id", "repeat").collect()
    assert Counter(row[:2] for row in result) == Counter(HOT_KEY_ROWS + NORMAL_ROWS)
    assert Counter(row[:2] for row in result if row.repeat is None) == Counter(
        NORMAL_ROWS
    )
    assert len({row.repeat for row in result} - {None}) == len(HOT_KEY_ROWS)


def test_packing_distributes_duplicate_rows_across_tasks(docs, setting):
    setting("spark.sql.files.maxPartitionBytes", "3k")
    chunks = packing.unpack_sequences(
        packing.pack_documents(
            docs, get_tokenizer_path(queries.TOKENIZER_FILENAME), end_id=1
        )
    ).collect()
    assert Counter(row.doc_id for row in chunks) == Counter(
        doc_id for doc_id, _ in HOT_KEY_ROWS + NORMAL_ROWS
    )
    rows_per_task = Counter(row.sequence_id >> 32 for row in chunks if row.doc_id == 1)
    assert max(rows_per_task.values()) < 300


def test_sharding_shuffles_duplicate_rows_into_contiguous_slots(docs):
    result = (
        sharding.assign_shards(docs, 1, group=lit(0), size=lit(1))
        .orderBy("slot")
        .collect()
    )
    assert [row.slot for row in result] == list(range(len(HOT_KEY_ROWS + NORMAL_ROWS)))
    assert Counter((row.doc_id, row.text) for row in result) == Counter(
        HOT_KEY_ROWS + NORMAL_ROWS
    )
    assert (
        sum(left.doc_id != right.doc_id for left, right in zip(result, result[1:]))
        > 100
    )


@pytest.mark.parametrize(
    ("per_task", "tasks"),
    [("1048576", 5), ("1048576b", 5), ("512k", 10), ("2MB", 3), ("1g", 1)],
)
def test_task_count_respects_max_partition_bytes(spark, setting, per_task, tasks):
    setting("spark.sql.files.maxPartitionBytes", per_task)
    assert estimate_task_count(spark, 5 * 2**20) == tasks
