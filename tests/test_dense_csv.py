import re
from pathlib import Path

import numpy as np
import pytest

from rankweave.errors import BadInputError
from rankweave.jobs.factorize import evaluate_export
from rankweave.plans import factors
from rankweave.session import create_small_dataframe
from rankweave.sources import dense_csv
from rankweave.sources.versions import Version
from tests.brute_force import filter_by_side, read_served_vectors
from tests.compare import assert_same_rows, collect_rows

VALUE_PATTERN = r"-?\d\.\d{18}e[+-]\d{2,3}"
EXTREME_VALUES = [0.1, -0.0, 5e-324, 1.7976931348623157e308, 2e23, 1 / 3]


@pytest.fixture
def weights() -> np.ndarray:
    rng = np.random.default_rng(0)
    values = rng.normal(size=(50, 3)) * 10.0 ** rng.integers(-30, 30, (50, 3))
    values.flat[: len(EXTREME_VALUES)] = EXTREME_VALUES
    return values


@pytest.fixture
def matrix(spark, weights) -> dense_csv.DenseMatrix:
    rows = [(10 * idx - 200, vec) for idx, vec in enumerate(weights.tolist())]
    vectors = create_small_dataframe(spark, rows[::-1], "id bigint, vec array<double>")
    return dense_csv.DenseMatrix.in_id_order(vectors, 3)


def read_file_texts(version: Version) -> list[str]:
    files = sorted(Path(version.location("matrix")).glob("part-*.csv"))
    return [text for file in files if (text := file.read_text())]


@pytest.mark.parametrize("single_file", [False, True])
@pytest.mark.parametrize(
    "write, read, transposed",
    [
        (dense_csv.write_as_rows, dense_csv.read_as_rows, False),
        (dense_csv.write_as_columns, dense_csv.read_as_columns, True),
    ],
)
def test_matrix_round_trips_exactly_through_ordered_part_files(
    spark,
    matrix,
    weights,
    out,
    monkeypatch,
    configure,
    write,
    read,
    transposed,
    single_file,
):
    monkeypatch.setattr(dense_csv, "VALUES_PER_FILE", 16)
    texts = read_file_texts(write(matrix, out, single_file))
    assert len(texts) == 1 if single_file else len(texts) >= 10
    assert re.fullmatch(f"({VALUE_PATTERN}(,{VALUE_PATTERN})*\n)+", "".join(texts))
    loaded = np.loadtxt("".join(texts).splitlines(), delimiter=",")
    np.testing.assert_array_equal(loaded.T if transposed else loaded, weights)

    configure("spark.sql.files.maxPartitionBytes", "250")
    read_back = read(spark, out)
    assert (read_back.size, read_back.rank) == weights.shape
    assert_same_rows(
        read_back.vectors.select("idx", "vec"), enumerate(weights.tolist()), 0
    )
    expected_ids = [(idx, 10 * idx - 200) for idx in range(50)]
    assert_same_rows(dense_csv.read_exported_ids(spark, out), expected_ids)


def test_export_overwrites_previous_export(spark, small_dir, odd_dir, empty_dir, out):
    for data_dir in (small_dir, odd_dir, empty_dir):
        users = filter_by_side(read_served_vectors(data_dir), "W")
        rows = collect_rows(factors.write_user_factors(spark, data_dir, out))
        expected = [
            (n, user, users[user].tolist()) for n, user in enumerate(sorted(users))
        ]
        assert_same_rows(
            [(n, user, vec) for n, user, _, vec in rows], expected, tolerance=0
        )
        assert all(
            [float(x) for x in text.split(",")] == vec for _, _, text, vec in rows
        )


@pytest.mark.parametrize("read", [dense_csv.read_as_rows, dense_csv.read_as_columns])
@pytest.mark.parametrize(
    "text", ["1,2\n3\n", "1,2\n3\n4\n", "1\n2,3", "1,x\n", "1,,2\n", "nan\n"]
)
def test_rejects_malformed_files(spark, tmp_path, read, text):
    (tmp_path / "m.csv").write_text(text)
    with pytest.raises(BadInputError):
        read(spark, f"{tmp_path}/m.csv")


def evaluate(spark, export_dir: Path, w_text: str, h_text: str):
    (export_dir / "w.csv").write_bytes(w_text.encode())
    (export_dir / "h.csv").write_bytes(h_text.encode())
    rows = [(-5, 9, 2.0), (-5, 9, 3.0), (100, 10, 7.0), (20, 9, 2.0)]
    ratings = create_small_dataframe(
        spark, rows, "user_id bigint, item_id bigint, rating double"
    )
    return evaluate_export(ratings, f"{export_dir}/w.csv", f"{export_dir}/h.csv")


def test_external_files_are_matched_by_position(spark, tmp_path):
    result = evaluate(spark, tmp_path, "1,0\r\n2, 0\r\n0,3\r\n", "1,5\r\n0,2")
    assert_same_rows(result, [(3, 2, 4, 33.0, 6.0, 1.5**0.5)])


@pytest.mark.parametrize(
    "w_text, h_text",
    [("1\n2\n", "1,2\n"), ("1\n2\n3\n", "1,2,3\n"), ("1\n2\n3\n", "1,2\n3,4\n")],
)
def test_rejects_mismatched_shapes(spark, tmp_path, w_text, h_text):
    with pytest.raises(BadInputError, match="3 users and 2 items"):
        evaluate(spark, tmp_path, w_text, h_text)
