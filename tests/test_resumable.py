from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rankweave.errors import ResumeError
from rankweave.plans import descent
from rankweave.plans.inputs import load_ratings
from rankweave.training.config import TrainingConfig
from rankweave.training.grid import TileLimits
from rankweave.training.resumable import SavedRun
from tests.brute_force import (
    Descent,
    read_start_vectors,
    read_rating_triples,
    to_weight_rows,
)
from tests.compare import assert_same_rows

CONFIG = TrainingConfig(rank=2, num_blocks=2, epochs=2, beta=0.6, reg_lambda=0.1)


def test_resumed_run_matches_uninterrupted_run(spark, any_dir):
    config = replace(descent.PER_UPDATE_RUN, epochs=3)
    expected = Descent(
        read_rating_triples(any_dir), config, read_start_vectors(any_dir)
    ).run()
    assert_same_rows(
        descent.fit_resume_after_stop(spark, any_dir), to_weight_rows(expected.vectors)
    )


def test_resume_skips_completed_work_and_ignores_partial_checkpoint(
    spark, odd_dir, out
):
    run = SavedRun.begin(
        load_ratings(spark, odd_dir), CONFIG, out, limits=TileLimits(ratings=50)
    )
    assert run.tiles.grid.front.num_bands > 1
    run.advance(until=1)
    # Simulate an interrupted checkpoint write: it has data but no manifest.
    partial_checkpoint_dir = Path(out, "v000002", "pieces")
    partial_checkpoint_dir.mkdir(parents=True)
    (partial_checkpoint_dir / "part-00000.parquet").write_bytes(b"PAR1")

    resumed = SavedRun.open(spark, CONFIG, out)
    assert resumed.sub_epochs_done == 1
    expected = to_weight_rows(
        Descent(read_rating_triples(odd_dir), CONFIG).run().vectors
    )
    assert_same_rows(resumed.advance().model().weights(), expected)
    assert_same_rows(resumed.advance().model().weights(), expected)
    assert [
        checkpoint.info["sub_epochs_done"] for checkpoint in resumed.folder.history()
    ] == [4, 3, 1, 0]
    with pytest.raises(ResumeError, match=r"no saves after the sub-epochs \[2\]"):
        resumed.losses()


def test_losses_cover_completed_epochs_and_latest_checkpoint(spark, odd_dir, out):
    run = SavedRun.begin(load_ratings(spark, odd_dir), CONFIG, out)
    expected = Descent(read_rating_triples(odd_dir), CONFIG)
    assert run.losses() == ([], pytest.approx(expected.losses()))
    run.advance(until=3)
    (first_epoch_loss,), latest_loss = run.losses()
    expected.run_epoch(0)
    assert first_epoch_loss == pytest.approx(expected.losses())
    expected.run_epoch(1, only_stratum=0)
    assert latest_loss == pytest.approx(expected.losses())


def test_resume_rejects_mismatched_config_or_ratings(spark, odd_dir, out):
    ratings = load_ratings(spark, odd_dir)
    with pytest.raises(ResumeError, match="no saved run"):
        SavedRun.open(spark, CONFIG, out)
    SavedRun.begin(ratings, CONFIG, out)
    assert SavedRun.begin(ratings.repartition(3), CONFIG, out).sub_epochs_done == 0
    with pytest.raises(ResumeError, match="other parameters"):
        SavedRun.open(spark, replace(CONFIG, beta=0.7), out)
    with pytest.raises(ResumeError, match="other ratings"):
        SavedRun.begin(ratings.replace(2.5, 2.0, "rating"), CONFIG, out)


def test_checkpoints_use_zstd_without_changing_session_codec(spark, out):
    ratings = spark.range(60).selectExpr(
        "id DIV 3 user_id", "id % 7 item_id", "id % 5 * 1D rating"
    )
    original_codec = spark.conf.get("spark.sql.parquet.compression.codec")
    SavedRun.begin(ratings, CONFIG, out).advance(until=1)
    for version in "v000000", "v000001":
        footers = [
            pq.read_metadata(path)
            for path in Path(out, version, "pieces").glob("*.parquet")
        ]
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {"ZSTD"}
    assert spark.conf.get("spark.sql.parquet.compression.codec") == original_codec
