"""Results are unchanged when an executor's shuffle output is lost mid-job."""

import threading
from contextlib import contextmanager

import pytest

from rankweave.plans import blocks
from rankweave.plans.inputs import load_ratings
from rankweave.training import sgd
from rankweave.training.config import TrainingConfig
from rankweave.training.grid import TileLimits
from tests.brute_force import Descent, read_rating_triples, to_weight_rows
from tests.compare import assert_matches_sql, assert_same_rows


@contextmanager
def losing_shuffle_output(spark, every_stages: int):
    """Simulate executor loss by unregistering all shuffle output once per `every_stages` stages."""
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    injected_failures = []

    def drop_shuffle_output() -> None:
        seen_stage_ids = set()
        while not stop_event.wait(0.002):
            seen_stage_ids.update(status_tracker.getActiveStageIds())
            if len(seen_stage_ids) >= every_stages * (len(injected_failures) + 1):
                injected_failures.append(
                    map_output_tracker.removeOutputsOnExecutor(
                        spark.conf.get("spark.executor.id")
                    )
                )

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()
    assert injected_failures


@pytest.mark.parametrize("whole_chunks", [12, 0])
def test_training_recovers_from_lost_shuffle_output(
    spark, odd_dir, as_if_huge, whole_chunks
):
    limits = TileLimits(ratings=40, whole_chunks=whole_chunks)
    config = TrainingConfig(rank=2, num_blocks=2, epochs=2, beta=0.6, reg_lambda=0.1)
    expected = to_weight_rows(
        Descent(read_rating_triples(odd_dir), config).run().vectors
    )
    with losing_shuffle_output(spark, every_stages=7):
        factors = sgd.fit(load_ratings(spark, odd_dir), config, limits=limits)
        assert_same_rows(factors.model().weights(), expected)


def test_stratification_recovers_from_lost_shuffle_output(spark, odd_dir, as_if_huge):
    with losing_shuffle_output(spark, every_stages=5):
        stratified_df = blocks.stratify_ratings(spark, odd_dir)
        assert_matches_sql(stratified_df, blocks.STRATIFIED_RATINGS_SQL, odd_dir)
