"""Tests for the physical plan properties that the library relies on to scale."""

import re
import subprocess
import sys
from functools import partial

import pytest
from pyspark import cloudpickle

from rankweave.kernels.tiles import TrainingRun, train_tile
from rankweave.kernels.wavefront import Wavefront
from rankweave.model import ITEMS
from rankweave.plans import blocks, losses, matrix
from rankweave.plans.descent import PER_UPDATE_RUN
from rankweave.plans.inputs import load_ratings
from rankweave.storage import materialize


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query", [matrix.matrix_shape, losses.squared_loss, losses.loss_by_id]
)
def test_ratings_are_scanned_once_with_column_pruning(spark, odd_dir, plan_of, query):
    read_schemas = re.findall(
        r"ReadSchema: (.*rating.*)", plan_of(query(spark, odd_dir))
    )
    assert read_schemas == ["struct<user_id:bigint,item_id:bigint,rating:double>"]


def test_stratum_filter_uses_partition_pruning(spark, odd_dir, plan_of):
    plan = plan_of(blocks.stratify_ratings(spark, odd_dir).filter("stratum = 3"))
    assert re.search(r"PartitionFilters: .*stratum#\d+ = 3", plan)


def test_kernels_deserialize_without_package_installed():
    run = TrainingRun(
        Wavefront(1, [[0], [0]], 1),
        [3],
        [PER_UPDATE_RUN.update_rule(n_ratings=1)],
        0,
        [1],
    )
    kernel = partial(train_tile, run=run, wave=0)
    script = (
        "import pickle, sys; sys.modules['rankweave'] = None; "
        "assert list(pickle.load(sys.stdin.buffer)([])) == []"
    )
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(kernel), check=True
    )
