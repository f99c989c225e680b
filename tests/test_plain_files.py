"""An export that fails at any point can be recovered to a consistent pair of files."""

from pathlib import Path

import numpy as np
import pytest

from rankweave import jvm
from rankweave.jobs import factorize
from rankweave.sources import plain_files
from rankweave.sources.plain_files import (
    recover_pending_replacement,
    joining,
    replacing,
)
from rankweave.storage import read_small_file, write_small_file
from rankweave.training.config import TrainingConfig
from tests.brute_force import Descent, filter_by_side


class SimulatedCrash(Exception):
    """Failure injected by these tests."""


@pytest.fixture
def pair(spark, tmp_path) -> list[str]:
    paths = [str(tmp_path / "w.csv"), str(tmp_path / "elsewhere" / "h.csv")]
    replace_files(spark, paths, "old")
    return paths


def replace_files(spark, paths: list[str], text: str) -> None:
    with replacing(spark, *paths) as staging_paths:
        for staging_path in staging_paths:
            write_small_file(spark, staging_path, text)


def read_files(spark, paths: list[str]) -> list[str]:
    return [read_small_file(spark, path) for path in paths]


def list_file_names(directory: Path) -> set[str]:
    return {path.name for path in directory.rglob("*") if path.suffix != ".crc"}


def crash_at_call(monkeypatch, name: str, call_number: int) -> None:
    original, calls = getattr(plain_files, name), []

    def fail_on_nth_call(*args):
        calls.append(args)
        if len(calls) == call_number:
            raise SimulatedCrash
        return original(*args)

    monkeypatch.setattr(plain_files, name, fail_on_nth_call)


@pytest.mark.parametrize(
    "rename, outcome", [(1, "old"), (2, "old"), (3, "new"), (4, "new")]
)
def test_recovers_from_crash_at_any_rename(
    spark, tmp_path, monkeypatch, pair, rename, outcome
):
    crash_at_call(monkeypatch, "rename_over", rename)
    with pytest.raises(SimulatedCrash):
        replace_files(spark, pair, "new")
    assert set(read_files(spark, pair)) <= {"old", "new"}
    recover_pending_replacement(spark, pair)
    assert read_files(spark, pair) == [outcome, outcome]

    replace_files(spark, pair, "newest")
    assert read_files(spark, pair) == ["newest", "newest"]
    assert list_file_names(tmp_path) == {"w.csv", "elsewhere", "h.csv"}


def test_job_can_be_retried_in_place_after_export_failure(spark, tmp_path, monkeypatch):
    ratings = [
        (user, user * item % 5, float(item)) for user in range(9) for item in range(3)
    ]
    ratings_path, *factor_paths = (
        tmp_path / name for name in ("ratings.csv", "w.csv", "h.csv")
    )
    ratings_path.write_text("\n".join(",".join(map(str, rating)) for rating in ratings))
    for path, shape in zip(factor_paths, [(9, 2), (2, 5)]):
        np.savetxt(path, np.full(shape, 0.5), delimiter=",")
    original_bytes = [path.read_bytes() for path in factor_paths]
    config = TrainingConfig(2, 2, 1, 0.6, 0.1)

    def run_job() -> None:
        paths = tuple(map(str, factor_paths))
        options = {
            "start_paths": paths,
            "single_file": True,
            "loss_path": str(tmp_path),
        }
        factorize.factorize_files(spark, config, str(ratings_path), *paths, **options)

    crash_at_call(monkeypatch, "copy_stream", 3)
    with pytest.raises(SimulatedCrash):
        run_job()
    assert [path.read_bytes() for path in factor_paths] == original_bytes
    assert not {
        name
        for name in list_file_names(tmp_path)
        if "scratch" in name or "factors" in name
    }

    run_job()
    initial_vectors = {key: [0.5, 0.5] for key in Descent(ratings, config).vectors}
    expected = Descent(ratings, config, initial_vectors).run().vectors
    for side, path in zip("WH", factor_paths):
        vectors = [vec for _, vec in sorted(filter_by_side(expected, side).items())]
        np.testing.assert_allclose(
            np.loadtxt(path, delimiter=",", unpack=side == "H"), vectors
        )


@pytest.mark.parametrize("parts", [["a,b\n", "", "c,", "d\n"], [""]])
def test_merges_part_files_with_native_concat_when_supported(
    spark, tmp_path, monkeypatch, parts
):
    def resolve_without_checksums(spark, location):
        file_system, path = jvm.resolve(spark, location)
        return file_system.getRawFileSystem(), path

    monkeypatch.setattr(plain_files, "resolve", resolve_without_checksums)
    crash_at_call(monkeypatch, "copy_stream", 1)
    with joining(spark, str(tmp_path / "joined.csv")) as parts_dir:
        for part_number, text in reversed(list(enumerate(parts))):
            write_small_file(spark, f"{parts_dir}/part-{part_number:05}", text)
    assert (tmp_path / "joined.csv").read_text() == "".join(parts)
    assert list_file_names(tmp_path) == {"joined.csv"}


def test_replaces_files_when_rename_cannot_overwrite(spark, monkeypatch, pair):
    class NoOverwriteFileSystem:
        def __init__(self, file_system):
            self.getUri = file_system.getUri
            self.getConf = file_system.getConf

        def rename(self, *_) -> bool:
            return False

    def fake_resolve(spark, location, original_resolve=jvm.resolve):
        file_system, path = original_resolve(spark, location)
        return NoOverwriteFileSystem(file_system), path

    monkeypatch.setattr(jvm, "resolve", fake_resolve)
    replace_files(spark, pair, "new")
    assert read_files(spark, pair) == ["new", "new"]


def test_rejects_directory_as_replacement_target(spark, tmp_path, pair):
    with pytest.raises(ValueError, match="folder"):
        replace_files(spark, [pair[0], str(tmp_path / "elsewhere")], "new")
    assert read_files(spark, pair) == ["old", "old"]
