from pathlib import Path

import numpy as np
import pytest

from rankweave import cli
from rankweave.jobs import factorize
from rankweave.sources.versions import VersionedFolder
from rankweave.training.config import TrainingConfig
from rankweave.training.resumable import load_saved_config
from rankweave.training.tiles import TiledRatings
from tests.brute_force import Descent, filter_by_side, read_rating_triples


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def paths(tmp_path, odd_dir) -> list[str]:
    lines = [
        "user,item,rating",
        *(",".join(map(str, rating)) for rating in read_rating_triples(odd_dir)),
    ]
    (tmp_path / "ratings.csv").write_text("\n".join(lines))
    return [str(tmp_path / name) for name in ("ratings.csv", "w", "h")]


def parse_stdout(capsys) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in capsys.readouterr().out.splitlines())


def test_factorize_then_evaluate(spark, odd_dir, paths, tmp_path, capsys):
    options = ["--schedule", "per_epoch", "--loss-path", f"{tmp_path}/loss"]
    cli.main(["factorize", "4", "3", "1", "1.2", "0.5", *paths, *options])
    output = parse_stdout(capsys)
    config = TrainingConfig(4, 3, 1, 1.2, 0.5, "per_epoch", seed=int(output["seed"]))
    expected = Descent(read_rating_triples(odd_dir), config).run()
    for side in "WH":
        text = "".join(
            file.read_text() for file in sorted(Path(output[side]).glob("*.csv"))
        )
        vectors = [
            vec for _, vec in sorted(filter_by_side(expected.vectors, side).items())
        ]
        actual = np.loadtxt(text.splitlines(), delimiter=",", unpack=side == "H")
        np.testing.assert_allclose(actual, vectors, atol=1e-12)
    assert len(list(tmp_path.glob("loss/*/4factors.txt"))) == 1
    ingested = VersionedFolder(spark, f"{paths[1]}.quarantine").current()
    assert (
        list(ingested.schemas) == ["quarantine"]
        and ingested.read("quarantine").count() == 1
    )

    cli.main(["evaluate", *paths])
    output = parse_stdout(capsys)
    assert (float(output["loss"]), float(output["row_loss"])) == pytest.approx(
        expected.losses()
    )


def test_warm_start_updates_single_file_outputs_in_place(odd_dir, paths, tmp_path):
    command = [
        "factorize",
        "2",
        "3",
        "1",
        "0.6",
        "0.1",
        *paths,
        "--single-file",
        "--seed",
        "42",
    ]
    loss_options = ["--loss-path", str(tmp_path), "--final-loss-only"]
    config = TrainingConfig(2, 3, 1, 0.6, 0.1)
    initial_vectors = None
    for options in ([], ["--start", *paths[1:]]):
        cli.main([*command, *loss_options, *options])
        expected = Descent(read_rating_triples(odd_dir), config, initial_vectors).run()
        for side, path in zip("WH", paths[1:]):
            vectors = [
                vec for _, vec in sorted(filter_by_side(expected.vectors, side).items())
            ]
            actual = np.loadtxt(path, delimiter=",", unpack=side == "H")
            np.testing.assert_allclose(actual, vectors, atol=1e-12)
        assert float((tmp_path / "2factors.txt").read_text()) == pytest.approx(
            expected.losses()[0]
        )
        initial_vectors = expected.vectors

    with pytest.raises(SystemExit, match="1"):
        cli.main(["factorize", "5", *command[2:], "--start", *paths[1:]])


def crash(*_) -> None:
    raise ConnectionError("a crash, made up for this test")


def assert_plain_files_match(expected: Descent, paths: list[str]) -> None:
    for side, path in zip("WH", paths):
        vectors = [
            vec for _, vec in sorted(filter_by_side(expected.vectors, side).items())
        ]
        actual = np.loadtxt(path, delimiter=",", unpack=side == "H")
        np.testing.assert_allclose(actual, vectors, atol=1e-12)


def test_rerun_resumes_from_checkpoint_and_logs_all_epochs(
    spark, odd_dir, paths, tmp_path, out, monkeypatch
):
    options = ["--single-file", "--loss-path", str(tmp_path), "--run-path", out]
    command = ["factorize", "2", "4", "3", "0.6", "0.1", *paths, *options]
    run_wave, waves = TiledRatings.run_wave, []

    def fail_once(tiles, run, blocks, wave):
        waves.append(wave)
        return crash() if len(waves) == 10 else run_wave(tiles, run, blocks, wave)

    monkeypatch.setattr(TiledRatings, "run_wave", fail_once)
    with pytest.raises(ConnectionError):
        cli.main(command)
    assert not any(Path(path).exists() for path in paths[1:])
    cli.main(command)
    assert waves == [*range(10), *range(8, 12)]

    expected = Descent(read_rating_triples(odd_dir), load_saved_config(spark, out))
    losses = []
    for epoch in range(3):
        expected.run_epoch(epoch)
        losses.append(expected.losses()[0])
    assert_plain_files_match(expected, paths[1:])
    *epoch_lines, final_loss = (tmp_path / "2factors.txt").read_text().splitlines()
    np.testing.assert_allclose(
        np.loadtxt(epoch_lines, delimiter=","), list(enumerate(losses))
    )
    assert float(final_loss) == pytest.approx(losses[-1])
    with pytest.raises(SystemExit, match="1"):
        cli.main(["factorize", "3", *command[2:]])


def test_checkpointed_in_place_training_is_idempotent(
    odd_dir, paths, tmp_path, out, monkeypatch
):
    command = [
        "factorize",
        "2",
        "3",
        "1",
        "0.6",
        "0.1",
        *paths,
        "--single-file",
        "--seed",
        "42",
    ]
    cli.main(command)
    command += ["--start", *paths[1:], "--run-path", out]
    command += ["--loss-path", str(tmp_path), "--final-loss-only"]
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(factorize, "export_losses", crash)
        cli.main(command)
    monkeypatch.setattr(TiledRatings, "run_wave", crash)
    cli.main(command)

    config = TrainingConfig(2, 3, 1, 0.6, 0.1)
    initial_vectors = Descent(read_rating_triples(odd_dir), config).run().vectors
    expected = Descent(read_rating_triples(odd_dir), config, initial_vectors).run()
    assert_plain_files_match(expected, paths[1:])
    assert float((tmp_path / "2factors.txt").read_text()) == pytest.approx(
        expected.losses()[0]
    )


def test_rejects_run_path_equal_to_output_path(paths):
    with pytest.raises(SystemExit, match="2"):
        cli.main(
            [
                "factorize",
                "2",
                "3",
                "1",
                "0.6",
                "0.1",
                *paths,
                "--run-path",
                f"{paths[1]}/",
            ]
        )
    assert not Path(paths[1]).exists()


def test_single_file_output_does_not_overwrite_directory(paths):
    Path(paths[1]).mkdir()
    with pytest.raises(SystemExit, match="2"):
        cli.main(["factorize", "2", "3", "1", "0.6", "0.1", *paths, "--single-file"])
    assert Path(paths[1]).is_dir()


@pytest.mark.parametrize(
    "arguments, status",
    [
        ("0 3 1 0.6 0.1", 2),
        ("2 3 1 nan 0.1", 2),
        ("2 three 1 0.6 0.1", 2),
        ("--strict 2 1 1 0.6 0.1", 1),
        ("2 1 1 0 0.1", 1),
    ],
)
def test_failures_export_nothing(spark, paths, arguments, status):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["factorize", *arguments.split(), *paths])
    assert exc_info.value.code == status
    assert all(VersionedFolder(spark, path).latest() is None for path in paths[1:])
