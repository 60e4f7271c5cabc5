"""Tests that results are unchanged when shuffle output is lost and recomputed."""

import threading
import uuid

import numpy as np
import pytest

from fleetlake.llm import queries, sharding, simhash
from fleetlake.llm.embedding_dedup import find_embedding_duplicates
from fleetlake.llm.frames import MAX_ROWS_PER_ID
from tests.llm.corpus import EDGE_CASE_DOCS, make_documents_df, generate_prose
from tests.support import assert_rows, make_df


def run(spark, job, *, with_losses):
    """Run `job` and return its rows and the total number of stage attempts.

    If `with_losses` is set, simulate losing the worker that holds all shuffle output as each Spark job starts.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stop_event = threading.Event()
    scheduler = sc._jsc.sc().dagScheduler()
    host = sc._jsc.sc().env().blockManager().blockManagerId().host()
    tracker = sc.statusTracker()
    seen_job_counts = set()

    def inject_worker_loss():
        while with_losses and not stop_event.wait(0.005):
            if (job_count := scheduler.numTotalJobs()) not in seen_job_counts:
                scheduler.workerRemoved("worker", host, "a loss made up for the test")
                seen_job_counts.add(job_count)

    fault_injector = threading.Thread(target=inject_worker_loss)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    fault_injector.start()
    try:
        rows = job(spark).collect()
    finally:
        stop_event.set()
        fault_injector.join()
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    stages = filter(
        None,
        map(
            tracker.getStageInfo,
            {stage_id for job_info in jobs for stage_id in job_info.stageIds},
        ),
    )
    return rows, sum(
        stage.currentAttemptId + 1 for stage in stages if stage.numCompletedTasks
    )


def corpus(spark):
    """Build a corpus with distinct texts, exact and near duplicates, a heavily repeated row, and edge cases."""
    rows = [
        (doc_id, generate_prose(doc_id % 40, 600) + " more" * (doc_id // 80))
        for doc_id in range(120)
    ]
    return make_documents_df(
        spark, [*rows, *[(500, "again")] * (MAX_ROWS_PER_ID + 1), *EDGE_CASE_DOCS]
    )


def packed(spark):
    return queries.pack_pieces(corpus(spark))


def sharded(spark):
    return sharding.shard_documents(corpus(spark), 5)


def deduplicated(spark):
    return simhash.drop_near_duplicates(corpus(spark))


def grouped_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(20, 64)).repeat(3, axis=0) + rng.normal(
        0, 0.05, (60, 64)
    )
    return find_embedding_duplicates(
        make_df(
            spark, "vec_id bigint, embedding array<double>", enumerate(vectors.tolist())
        )
    )


@pytest.mark.parametrize("job", [packed, sharded, deduplicated, grouped_vectors])
def test_results_are_unchanged_after_shuffle_output_loss(spark, job):
    expected, baseline_attempts = run(spark, job, with_losses=False)
    actual, attempts = run(spark, job, with_losses=True)
    assert attempts > baseline_attempts
    assert_rows(actual, expected)
