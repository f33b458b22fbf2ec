"""Query results are unchanged when shuffle output is lost mid-job."""

from contextlib import contextmanager
from threading import Event, Thread

import pytest

from hazeflow.llm import queries


@contextmanager
def losing_shuffle_output(spark, times: int):
    """Simulate executor loss by dropping all map output whenever two more shuffles have started."""
    context = spark.sparkContext._jsc.sc()
    tracker = context.env().mapOutputTracker()
    stop_event = Event()
    losses = []

    def drop_map_outputs() -> None:
        trigger_shuffle_id = context.newShuffleId() + 2
        while len(losses) < times and not stop_event.wait(0.02):
            if tracker.getNumAvailableOutputs(trigger_shuffle_id):
                tracker.removeOutputsOnExecutor(context.env().executorId())
                losses.append(trigger_shuffle_id)
                trigger_shuffle_id += 2

    fault_injector = Thread(target=drop_map_outputs)
    fault_injector.start()
    try:
        yield losses
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.near_duplicate_groups,
        queries.source_mixture,
        queries.packed_sequences,
        queries.archived_pages,
    ],
)
def test_lost_shuffle_output_is_recomputed_with_same_result(spark, sample_dir, query):
    expected = sorted(query(spark, sample_dir).collect())
    with losing_shuffle_output(spark, times=2) as losses:
        actual = sorted(query(spark, sample_dir).collect())
    assert losses and actual == expected
