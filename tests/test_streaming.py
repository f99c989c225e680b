"""Streaming results match a single batch run despite crashes between micro-batches."""

import random
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pytest
from rankweave.plans import streams
from rankweave.plans.inputs import load_served_model
from rankweave.sources.id_maps import read_id_maps
from rankweave.sources.tables import read_table, stream_table
from rankweave.sources.versions import MANIFEST, VersionedFolder
from rankweave.streaming import learning, ratings, serving
from rankweave.streaming.job import StreamJob
from tests.brute_force import adapted_user_weights, finite, rmse
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.datasets import read_rows, write_table


def simulate_crash(output_dir: str, before_publishing: bool) -> None:
    """Simulate a crash in the last micro-batch, before or after its output was published."""
    last_batch_id = max(
        int(file.name) for file in Path(output_dir, "_stream/commits").glob("[0-9]*")
    )
    files_to_delete = [*Path(output_dir, "_stream/commits").glob(f"*{last_batch_id}*")]
    if before_publishing:
        files_to_delete += max(Path(output_dir).glob("v*")).glob(f"*{MANIFEST}*")
    for file in files_to_delete:
        file.unlink()


@pytest.fixture
def deliver(spark, tmp_path, out):
    """Feed rows to a job in three batches, crashing once after and once before publishing."""

    def run(
        table: str, rows: list[tuple], make_job: Callable[..., StreamJob]
    ) -> list[list[tuple]]:
        batch_size = len(rows) // 3 + 1
        batches = [
            rows[start : start + batch_size]
            for start in range(0, len(rows), batch_size)
        ]
        for batch_id, batch in enumerate(batches):
            if batch_id:
                simulate_crash(out, before_publishing=batch_id == 2)
            write_table(
                tmp_path / f"{table}.parquet" / f"{batch_id}.parquet", table, batch
            )
            make_job(stream_table(spark, str(tmp_path), table)).catch_up()
        return batches

    return run


def shuffled(data_dir: str, table: str) -> list[tuple]:
    rows = read_rows(data_dir, table)
    return random.Random(1).sample(rows, len(rows))


def read_events_with_redelivery(data_dir: str) -> list[tuple]:
    """Return events sorted by ID, followed by duplicates of the first 30."""
    events = sorted(read_rows(data_dir, "rating_events"), key=lambda event: event[0])
    return events + events[:30]


def test_current_ratings(spark, odd_dir, out, deliver):
    events = shuffled(odd_dir, "rating_events")
    deliver(
        "rating_events",
        events,
        lambda stream: ratings.stream_rating_changes(stream, out),
    )
    assert_matches_sql(
        ratings.read_current_ratings(spark, out), streams.CURRENT_RATINGS_SQL, odd_dir
    )
    invalid_ids = [
        (event_id,)
        for event_id, user, item, kind, value, time, _ in events
        if None in (user, item, time)
        or not (kind == "delete" or kind == "set" and finite(value))
    ]
    quarantine = VersionedFolder(spark, out).read_appended("quarantine")
    assert_same_rows(quarantine.select("event_id"), invalid_ids)


def test_counts(spark, odd_dir, out, deliver):
    deliver(
        "ratings",
        shuffled(odd_dir, "ratings"),
        lambda stream: ratings.stream_count_updates(stream, out),
    )
    assert_matches_sql(
        ratings.read_current_counts(spark, out), streams.CURRENT_COUNTS_SQL, odd_dir
    )


def test_indices_are_assigned_in_first_seen_order(spark, odd_dir, out, deliver):
    rows = sorted(read_rows(odd_dir, "ratings"), key=lambda row: str(row[0]))
    batches = deliver(
        "ratings", rows, lambda stream: ratings.stream_id_assignments(stream, out)
    )
    expected = []
    for column, side in enumerate("WH"):
        first_seen = {}
        for batch_id, batch in enumerate(batches):
            valid_ids = {
                row[column] for row in batch if None not in row[:2] and finite(row[2])
            }
            first_seen |= dict.fromkeys(sorted(valid_ids - first_seen.keys()), batch_id)
        expected += [
            (side, *entry, idx) for idx, entry in enumerate(first_seen.items())
        ]
    assert {row[2] for row in expected} == {0, 1, 2}
    assert_same_rows(read_id_maps(VersionedFolder(spark, out)), expected)


def test_requests_are_scored_exactly_once(spark, odd_dir, out, deliver):
    model = load_served_model(spark, odd_dir)
    requests = shuffled(odd_dir, "score_requests")
    deliver(
        "score_requests",
        requests,
        lambda stream: serving.score_requests(stream, model, out),
    )
    scored, unscored = map(
        VersionedFolder(spark, out).read_appended, ("predictions", "unscored")
    )
    assert_matches_sql(scored, streams.SCORED_REQUESTS_SQL, odd_dir)
    assert scored.count() + unscored.count() == len(set(requests))


def test_hourly_errors(spark, odd_dir, out, deliver):
    model = load_served_model(spark, odd_dir)
    events = shuffled(odd_dir, "rating_events")
    deliver(
        "rating_events",
        events,
        lambda stream: serving.stream_hourly_errors(stream, model, out),
    )
    assert_matches_sql(
        serving.read_hourly_errors(spark, out), streams.HOURLY_ERRORS_SQL, odd_dir
    )


def test_user_updates_deduplicate_redelivered_events(spark, filled_dir, out, deliver):
    model = load_served_model(spark, filled_dir)
    events = read_events_with_redelivery(filled_dir)
    deliver(
        "rating_events",
        events,
        lambda stream: learning.stream_user_updates(stream, model, out),
    )
    assert_same_rows(
        learning.read_adapted_weights(spark, out), adapted_user_weights(filled_dir)
    )


def test_user_updates_apply_late_events_in_order(spark, odd_dir, out, deliver):
    model = load_served_model(spark, odd_dir)
    events = shuffled(odd_dir, "rating_events")
    deliver(
        "rating_events",
        events,
        lambda stream: learning.stream_user_updates(stream, model, out),
    )
    assert_same_rows(
        learning.read_adapted_weights(spark, out), adapted_user_weights(odd_dir)
    )


@pytest.mark.parametrize(
    "reader, texts",
    [
        ("csv", ["1,7,2\n\nbad\n2,7,3\n", "1,7,2\r\n1,8,0.5", "user,item,rating"]),
        ("item_files", ["7:\n1,2\nbad\n2,3\n", "7:\r\n1,2", "8:\n1,0.5", "1,5"]),
    ],
)
def test_synthetic_files_are_ingested_exactly_once(spark, tmp_path, out, reader, texts):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for batch_id, text in enumerate(texts):
        if batch_id:
            simulate_crash(out, before_publishing=batch_id == 2)
        (landing_dir / f"f{batch_id}").write_bytes(text.encode())
        ratings.ingest_files(spark, str(landing_dir), reader, out).catch_up()
    assert_same_rows(
        ratings.summarize_ingested_by_item(spark, out), [(7, 2, 3, 7.0), (8, 1, 1, 0.5)]
    )
    file_stats = sorted(collect_rows(ratings.summarize_ingested_by_file(spark, out)))
    assert (file_stats[0], file_stats[-1][1:]) == (("f0", 2, 1, 5.0), (0, 1, 0.0))
    quarantine = VersionedFolder(spark, out).read_appended("quarantine")
    assert quarantine.filter("line_text = 'bad'").first().line_no == 3


@pytest.mark.parametrize("reader", ["csv", "item_files"])
def test_ingestion_handles_empty_folder_and_picks_up_new_files(
    spark, tmp_path, out, reader
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = ratings.ingest_files(spark, str(landing_dir), reader, out)
    job.catch_up()
    assert collect_rows(ratings.summarize_ingested_by_item(spark, out)) == []
    (landing_dir / "f").write_text("3:\n1,3,3")
    query = job.start("1 second")
    query.processAllAvailable()
    query.stop()
    assert collect_rows(ratings.summarize_ingested_by_item(spark, out)) == [
        (3, 1, 1, 3.0)
    ]
