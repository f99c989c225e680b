from pathlib import Path
from types import SimpleNamespace

import pytest

from rankweave import storage
from rankweave.plans import matrix, solvers
from rankweave.sources.versions import POINTER_FILE, VersionedFolder
from tests.compare import assert_same_rows, collect_rows
from tests.datasets import make_edge_case_tables, write_tables


def fake_session(master: str, settings: dict) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_requires_configured_shared_folder():
    session = fake_session("yarn", {storage.CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert storage.new_temp_path(session, "job").startswith(
        "hdfs:///shared/rankweave/job-"
    )
    with pytest.raises(ValueError, match=storage.CHECKPOINT_SETTING):
        storage.get_shared_folder(fake_session("yarn", {}))


def test_scratch_space_removes_only_its_own_tables(spark):
    with storage.Scratch(spark) as outer:
        outer_df = outer.keep(spark.range(3))
        with storage.Scratch(spark) as inner:
            inner_file, *_ = inner.keep(spark.range(3)).inputFiles()
        assert storage.list_names(spark, inner_file) == []
        assert outer_df.count() == 3


def test_version_is_visible_only_after_commit(spark, out):
    folder = VersionedFolder(spark, out)
    with pytest.raises(FileNotFoundError):
        folder.current()
    folder.publish({"a": spark.range(1), "b": spark.range(2)}, note="first")
    Path(out, "unrelated.txt").write_text("stays")

    with pytest.raises(KeyboardInterrupt), folder.draft() as draft:
        draft.write("a", spark.range(5))
        raise KeyboardInterrupt
    assert folder.current().info == {"note": "first"}
    assert [folder.current().read(name).count() for name in "ab"] == [1, 2]

    folder.append({"a": spark.range(7, 9)})
    assert [version.number for version in folder.history()] == [2, 0]
    assert_same_rows(folder.read_appended("a"), [(0,), (7,), (8,)])
    assert Path(out, "unrelated.txt").read_text() == "stays"


def test_append_does_not_scan_full_version_history(spark, out, monkeypatch):
    folder = VersionedFolder(spark, out)
    paths = []
    resolve = storage.resolve
    for number in range(90):
        folder.append(
            {"rows": spark.range(number, number + 1)} if number % 40 == 0 else {}
        )
    monkeypatch.setattr(
        storage, "resolve", lambda *args: paths.append(args[1]) or resolve(*args)
    )
    assert folder.append({}).number == 90
    assert out not in paths and len(paths) < 25
    assert_same_rows(folder.read_appended("rows"), [(0,), (40,), (80,)])


@pytest.mark.parametrize("pointer", ["", "9", "made up", "77"])
def test_current_version_tolerates_stale_or_corrupt_pointer(spark, out, pointer):
    folder = VersionedFolder(spark, out)
    for _ in range(12):
        folder.publish({})
    Path(out, POINTER_FILE).write_text(pointer)
    assert folder.current().number == 11
    storage.overwrite_small_file(spark, f"{out}/{POINTER_FILE}", pointer)
    assert folder.current().number == 11


def test_solver_uses_fixed_checkpoint_count_and_cleans_up_scratch(
    spark, odd_dir, monkeypatch
):
    df_class = type(spark.range(0))
    shared_dir = storage.get_shared_folder(spark)
    calls = []
    checkpoint = df_class.checkpoint
    before = storage.list_names(spark, f"{shared_dir}/rankweave")
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: calls.append(sweeps) or checkpoint(df)
    )
    for sweeps in (1, 5):
        solvers.fit_bias_baseline(spark, odd_dir, sweeps=sweeps)
    assert calls.count(1) == calls.count(5) == 3
    assert storage.list_names(spark, f"{shared_dir}/rankweave") == before


def test_write_small_file_does_not_overwrite(spark, out):
    storage.write_small_file(spark, f"{out}/note", "größe")
    with pytest.raises(FileExistsError):
        storage.write_small_file(spark, f"{out}/note", "other")
    assert storage.read_small_file(spark, f"{out}/note") == "größe"


def test_extend_id_index_preserves_existing_indices(spark, odd_dir, tmp_path, out):
    before = collect_rows(matrix.extend_id_index(spark, odd_dir, out))
    assert_same_rows(matrix.extend_id_index(spark, odd_dir, out), before)
    tables = make_edge_case_tables()
    tables["ratings"].append((-1000, 5, 1.0, None))
    n_users = sum(side == "W" for side, *_ in before)
    after = matrix.extend_id_index(spark, write_tables(tmp_path, **tables), out)
    assert_same_rows(after, [*before, ("W", -1000, n_users, True)])
