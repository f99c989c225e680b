"""Small input tables for the tests. All rows, including the corrupted text, are synthetic."""

import random
from datetime import datetime, timedelta, timezone
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rankweave.sources.tables import SCHEMAS

CUTOFF = datetime(2024, 11, 1, tzinfo=timezone.utc)
USER_IDS = [-(2**63), -7, 0, *range(1, 120, 4), 2**53 + 1, 2**53 + 2, 2**63 - 1]
ITEM_IDS = [-3, 0, *range(5, 150, 6), 2**53 + 1, 2**63 - 1]

CSV_LINES = [
    "user,item,rating",
    "1,2,3",
    "1,2,3",
    " +007\t, -2 ,0\r",
    "3,4,2.5,2024-01-01,ünïcode," + "9," * 500,
    "4,4,.5",
    "5,4,5.",
    "6,2,1E-1",
    "-9223372036854775808,9223372036854775807,4",
    "",
    None,
    " \t\r",
    "9223372036854775808,1,1",
    "1,2",
    "1;2;3",
    ",,",
    "1,,3",
    "1.0,2,3",
    '"1","2","3"',
    "1,2,4f",
    "1,2,NaN",
    "1,2,Infinity",
    "1,2,1e999",
    "1,2,0x1p3",
    "1,2,.",
    "1,2,４",
    " 1,2,3",
    "1,2\u0085,3",
    "1,2,3\f",
    "1 1,2,3",
]

ITEM_FILE_TEXTS = [
    "10:\n1,5,2024-01-01\n2,3.5\n2,3.5",
    "\r\n 0010: \r\n\r\n3,4\r\nguest,4\r\n4\r\n5,NaN\r\n",
    "-11:\n1,0\n",
    "12:\n",
    "1,5\n13:\n2,4",
    "14:\n1,5\n15:\n2,4",
    "16:\n1,5,note:",
    "title 17:\n1,5",
    "18 :\n1,5",
    ":\n1,5",
    "99999999999999999999:\n1,5",
    "",
    " \n\r\n",
    None,
]


def hours_after_cutoff(hours: float) -> datetime:
    """Return the timestamp ``hours`` after the start of the held-out period."""
    return CUTOFF + timedelta(hours=hours)


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the named input table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables to a data directory; omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, duplicates, ties, extreme ids, malformed vectors and a hot key."""
    rng = random.Random(7)
    return {
        "ratings": _make_edge_case_ratings(rng),
        "rating_lines": [
            (name, line_no, line)
            for name, lines in (
                ("a.csv", CSV_LINES),
                ("b_2.csv", CSV_LINES[:4]),
                ("c", [None]),
            )
            for line_no, line in enumerate(lines, start=1)
        ],
        "item_files": [
            (f"f{index}.txt", text) for index, text in enumerate(ITEM_FILE_TEXTS)
        ],
        "rating_events": _make_edge_case_events(rng),
        "score_requests": _make_edge_case_requests(rng),
        "user_factors": _make_edge_case_vectors(
            rng, [*USER_IDS[:-4], *USER_IDS[-2:], 777]
        ),
        "item_factors": _make_edge_case_vectors(
            rng, [*ITEM_IDS[:-4], *ITEM_IDS[-2:], 888]
        ),
        "w_cells": _make_edge_case_cells(rng, [*USER_IDS[:-4], 777]),
        "h_cells": [
            (f, item, x)
            for item, f, x in _make_edge_case_cells(rng, [*ITEM_IDS[1:], 888])
        ],
        "training_runs": [
            (1, "per_update", 2, 3, 1, 0.6, 0.1),
            (2, "per_update", 2, 3, 1, 0.6, 0.1),
            (3, "per_epoch", 6, 1, 2, 1.1, 0.0),
            (4, "per_epoch", 3, 3, 0, 1.1, 0.1),
            (5, "per_epoch", 3, 3, 1, 0.0, 0.1),
            (6, "Per Epoch", 3, 3, 1, 1.1, 0.1),
            (7, None, None, None, None, None, None),
            (8, "per_epoch", 0, 3, 1, 1.1, 0.1),
            (9, "per_epoch", 3, 3, 1, nan, 0.1),
            (10, "per_epoch", 3, 3, 1, 1.1, inf),
            (11, "per_epoch", 3, 3, -1, 1.1, 0.1),
        ],
        "panel_users": [
            (user, hours_after_cutoff(0))
            for user in (None, 999, -7, -7, *USER_IDS[5:16])
        ],
    }


def _make_edge_case_ratings(rng: random.Random) -> list[tuple]:
    values = [0.0, 1.0, 2.5, 3.0, 4.0, 4.0, 5.0, 5.0, -1.0, 10.0]
    timestamps = [
        None,
        hours_after_cutoff(0),
        hours_after_cutoff(-1e-9),
        hours_after_cutoff(-3),
        hours_after_cutoff(2),
        hours_after_cutoff(-900),
        hours_after_cutoff(700),
        hours_after_cutoff(-500_000),
    ]
    rows = [
        tuple(
            rng.choice(choices) for choices in (USER_IDS, ITEM_IDS, values, timestamps)
        )
        for _ in range(260)
    ]
    heavy_user_rows = [(0, item, 3.0, hours_after_cutoff(-5)) for item in ITEM_IDS[3:]]
    disconnected_rows = [
        (500, 500, 4.0, hours_after_cutoff(-1)),
        (501, 500, 2.0, hours_after_cutoff(1)),
        (502, 501, 1.0, None),
    ]
    zero_sum_rows = [
        (1, 0, 1.0, hours_after_cutoff(-2)),
        (1, 0, -1.0, hours_after_cutoff(-2)),
    ]
    invalid_rows = [
        (None, 5, 3.0, hours_after_cutoff(1)),
        (1, None, None, None),
        (None, None, nan, None),
    ]
    invalid_rows += [
        (1, ITEM_IDS[-1], rating, hours_after_cutoff(1))
        for rating in (None, nan, inf, -inf)
    ]
    rows += (
        heavy_user_rows
        + disconnected_rows
        + zero_sum_rows
        + 2 * invalid_rows
        + 160 * [(-7, 5, 4.0, hours_after_cutoff(-9))]
    )
    rng.shuffle(rows)
    return rows


def _make_edge_case_events(rng: random.Random) -> list[tuple]:
    column_choices = (
        [None, 600, *USER_IDS[:12], *[-7] * 6],
        [None, 600, *ITEM_IDS[:9]],
        [None, "SET", "delete ", *["delete"] * 3, *["set"] * 12],
        [None, nan, inf, *[0.0, 1.0, 3.5, 5.0] * 3],
        [
            None,
            *(
                hours_after_cutoff(hours)
                for hours in (-500_000, -9, -3, -2, 0, 0.25, 0.75, 2, 1500)
            ),
        ],
    )
    rows = [
        (3 * n - 50, *map(rng.choice, column_choices), hours_after_cutoff(1500 + n))
        for n in range(240)
    ]
    return rows + rows[::9]


def _make_edge_case_requests(rng: random.Random) -> list[tuple]:
    rows = [
        (request_id, user, item, hours_after_cutoff(request_id))
        for request_id, user in enumerate([None, None, 999, *USER_IDS[:14]])
        for item in rng.sample(
            [None, 500, 999, *ITEM_IDS], 25 if request_id % 4 == 0 else 4
        )
    ]
    return rows + rows[::5]


def _make_edge_case_vectors(rng: random.Random, ids: list[int]) -> list[tuple]:
    vectors = [[rng.randrange(-300, 1400) / 1024 for _ in range(8)] for _ in ids]
    valid = vectors[0]
    malformed = [
        None,
        [],
        valid[:7],
        [*valid, 1.0],
        *([x, *valid[1:]] for x in (None, nan, -inf)),
    ]
    vectors[6:17] = [*malformed, [0.0] * 8, valid, valid, [-x for x in valid]]
    return list(zip(ids, vectors, strict=True))


def _make_edge_case_cells(rng: random.Random, ids: list[int]) -> list[tuple]:
    weights = [None, nan, inf, -0.5, *(n / 16 for n in range(6, 24))]
    cells = ((key, factor) for key in ids for factor in range(-1, 4))
    rows = [(*cell, rng.choice(weights)) for cell in cells if rng.random() < 0.9]
    return [*rows, *rows[::6], (999, 5, 1.0)]
