"""Losing an executor loses its shuffle files. Queries must recompute them and return the same rows."""

import threading
import time
from contextlib import contextmanager

import pytest

import corpus_pipeline
from ebbwatch.llm import queries
from tests.helpers import assert_same_rows

QUERIES = [
    queries.toxicity_scores,
    queries.packed_pieces,
    queries.exact_top_matches,
    queries.token_round_trips,
    queries.license_findings,
    queries.shard_slots,
    queries.personal_data_spans,
    queries.language_model_scores,
    queries.near_duplicate_classes,
    queries.approximate_neighbours,
    corpus_pipeline.run,
]


@contextmanager
def losing_shuffle_files(spark):
    """Unregister all shuffle output once per Spark job. Yields the IDs of the affected jobs."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    status_tracker = spark.sparkContext.statusTracker()
    affected_job_ids = set()
    stop_event = threading.Event()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.05):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                affected_job_ids.update(new_job_ids)

    injector_thread = threading.Thread(target=inject_shuffle_loss)
    injector_thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        injector_thread.join()


def test_shuffle_loss_triggers_recomputation(spark):
    sc = spark.sparkContext
    computed_count = sc.accumulator(0)
    shuffled_rdd = (
        sc.parallelize(range(8), 2)
        .map(lambda x: (x, computed_count.add(1)))
        .partitionBy(2)
    )
    assert (shuffled_rdd.count(), shuffled_rdd.count(), computed_count.value) == (
        8,
        8,
        8,
    )
    with losing_shuffle_files(spark):
        sc.parallelize([1], 1).foreach(time.sleep)
    assert (shuffled_rdd.count(), computed_count.value) == (8, 16)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_results_are_unchanged_after_shuffle_loss(spark, small, query):
    expected = query(spark, small).toArrow()
    with losing_shuffle_files(spark) as affected_job_ids:
        actual = query(spark, small).toArrow()
    assert affected_job_ids and len(expected)
    assert_same_rows(actual, expected)
