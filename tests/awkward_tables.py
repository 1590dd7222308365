"""Small edge-case test tables. All rows and malformed strings are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.schema import LOAN_TYPES, PRODUCTION_FEATURES
from tests.support import INF, NAN

FIRST_DAY = date(2030, 1, 1)
MIDNIGHT = datetime(2030, 1, 1, tzinfo=UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_ARROW_TYPES = {
    "int": "int32",
    "bigint": "int64",
    "double": "float64",
    "string": "string",
}
_LOAN_FIELDS = [(name, _ARROW_TYPES[dtype]) for name, dtype in LOAN_TYPES.items()]
_DELIVERY_FIELDS = [("batch_date", pa.date32()), ("arrived_at", _TIMESTAMP_TYPE)]
_BATCH_FIELDS = [_LOAN_FIELDS[0], *_DELIVERY_FIELDS, *_LOAN_FIELDS[1:]]

EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "NA",
        " NA\t",
        "na",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "1_000",
        "0,65",
    ),
    *(
        "1 204",
        "7",
        "007",
        "+8",
        "-0.25",
        ".69",
        "3.",
        "3.5e4",
        "1E-2",
        " 17 ",
        "5\n",
        "1e999",
    ),
    *(
        "1e-999",
        ".",
        "e5",
        "12..5",
        "٣",
        "—",
        "9" * 45,
        'say "no"',
        "back\\slash",
        "two\nlines",
    ),
    *("a\r\nb", "#x"),
]

_VALUES_BY_TYPE = {
    "int": [None, 0, 0, 1, 2, -3, 2**31 - 1],
    "bigint": [None, 0, 5 * 10**9, -(10**12), 2**52],
    "double": [None, NAN, 0.0, -0.0, 0.25, -1.5, 1e12],
    "string": EDGE_CASE_STRINGS,
}


def _make_loan(rng: random.Random, loan_id: int) -> dict:
    loan = {
        name: rng.choice(_VALUES_BY_TYPE[dtype]) for name, dtype in LOAN_TYPES.items()
    }
    loan.update(id=loan_id, loss=rng.choice([None, 0, 0, 0, -4, 3, 100]))
    loan.update(
        f1=None, f3=2.5, f4=7, f6=None, f7=loan["f5"], f8=rng.randrange(11), f150=None
    )
    loan.update(f9=rng.choice([INF, -INF, 1.0, 2.0]))
    loan.update(f50=rng.choice(["a", "A", "", "NA", None]))
    return loan


def _make_deliveries(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(70):
        day = rng.randrange(3)
        hours = rng.choice([0, 12, 24, 100])
        arrived_at = MIDNIGHT + timedelta(days=day, hours=hours, microseconds=i - 35)
        loan = _make_loan(rng, rng.randrange(150, 230))
        rows.append(
            {**loan, "batch_date": FIRST_DAY + timedelta(day), "arrived_at": arrived_at}
        )
    unlabelled_row = {**rows[0], "batch_date": FIRST_DAY + timedelta(5), "loss": None}
    return [*rows, *[rows[1]] * 35, unlabelled_row]


def _make_lines() -> list[tuple]:
    edge_values = [
        text for text in EDGE_CASE_STRINGS if text is not None and "\n" not in text
    ]
    integers = [
        *map(str, (2**31 - 1, 2**31, -(2**31), -(2**63), 2**63)),
        "0" * 50 + "1",
    ]
    files = {
        "a/plain.csv": [
            "id,f2,f67,loss",
            *["1,2,0.5,0"] * 2,
            "",
            "id,f2,f67,loss",
            "2,NA,,9",
        ],
        "a/broken.csv": [
            "id,f2,loss",
            "3,1",
            "3,1,0,",
            ",1,0",
            "NA,1,0",
            "x,1.5,0",
            "4,1,ten",
        ],
        "b/reordered.csv": [
            "loss,extra,f50,id,f2,f2,F2",
            "1,?,any text,5,1,bad,bad",
            "1,,,5,bad,1,1",
        ],
        "b/doubles.csv": ["id,f67", *(f"6,{text}" for text in edge_values)],
        "b/integers.csv": [
            "f25,f2,id",
            *(f"{text},{text},7" for text in edge_values + integers),
        ],
        "b/no ids.csv": ["f2,loss", "1,0"],
        "c/only a header.csv": ["id,lonely,"],
        "c/widths.csv": [
            "id,small,long,huge,too_huge,real,never",
            f"8,+{2**31 - 1},{2**31},{2**63},{'9' * 39},1,NA",
            f"9,-{'0' * 60}5,{-(2**63)},-00{'9' * 38},1,1e3,",
        ],
    }
    rows = [
        (name, n, text)
        for name, lines in files.items()
        for n, text in enumerate(lines, 1)
    ]
    return [*rows, ("c/headless.csv", 2, "1,2"), ("c/headless.csv", 5, "")]


def _make_scores(rng: random.Random) -> list[tuple]:
    def random_score() -> float | None:
        return rng.choice(
            [None, NAN, 0.0, 1.0, 0.5, round(rng.random(), 1), rng.random()]
        )

    def random_loan_id() -> int:
        return rng.choice([160, rng.randrange(900)])

    mixed_losses = [None, 0, 0, 0, -1, 12]
    groups = [
        (1, "old", 400, random_score, mixed_losses),
        (1, "new", 400, random_score, mixed_losses),
        (2, "old", 1500, lambda: 0.3 + rng.random() * 1e-9, mixed_losses),
        (2, "new", 100, lambda: 0.2, mixed_losses),
        (3, "old", 30, random_score, [None]),
        (3, "Old", 30, random_score, mixed_losses),
        (4, "old", 30, random_score, [0]),
        (4, "new", 30, lambda: NAN, mixed_losses),
        (5, "old", 60, random_score, mixed_losses),
        (6, "old", 60, random_score, mixed_losses),
        (7, "other", 2, random_score, mixed_losses),
        (99, "old", 60, random_score, mixed_losses),
    ]
    return [
        (run_id, model, random_loan_id(), score_fn(), rng.choice(losses), MIDNIGHT)
        for run_id, model, n_rows, score_fn, losses in groups
        for _ in range(n_rows)
    ]


def _make_reports(rng: random.Random) -> list[tuple]:
    losses = [None, 0, 0, 5, 9]
    timestamps = [MIDNIGHT + timedelta(days) for days in range(3)]
    return [
        (rng.randrange(100, 400), rng.choice(losses), rng.choice(timestamps))
        for _ in range(400)
    ]


def _make_runs() -> list[tuple]:
    thresholds = ["0.5", " .2 \r\n", "0,6", None, "9e-1\n", "0.6\n0.7", "", "0.4"]
    versions = ["v1", "v1", "v1", "v2", None, "V1", "v2", "v2"]
    days = [0, 2, 1, 3, 4, 5, 6, 7]
    return [
        (run_id, FIRST_DAY + timedelta(day), version, threshold)
        for run_id, (day, version, threshold) in enumerate(
            zip(days, versions, thresholds), start=1
        )
    ]


def _make_trees(rng: random.Random) -> list[tuple]:
    rows = []
    for tree_id in rng.sample(range(100), 14):
        features = rng.choices(PRODUCTION_FEATURES, k=rng.randint(1, 6))
        thresholds = [rng.choice([0.0, 1.0, -2.0, 0.25]) for _ in features]
        leaves = [rng.randint(-64, 64) / 64 for _ in range(2 ** len(features))]
        rows.append(
            (
                tree_id,
                ["base", "candidate"][len(rows) % 2],
                features,
                thresholds,
                leaves,
            )
        )
    constant_trees = [
        (tree_id, "flat", ["f2"], [0.0], [0.0, 0.0]) for tree_id in (200, 201)
    ]
    return rows + constant_trees


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all eight tables as Parquet files with their rows in random order."""
    rng = random.Random(7)
    long = pa.int64()
    integer = pa.int32()
    string = pa.string()
    double = pa.float64()
    tables = {
        "loan_train": (_LOAN_FIELDS, [_make_loan(rng, 3 * i - 9) for i in range(61)]),
        "loan_holdout": (_LOAN_FIELDS, [_make_loan(rng, i) for i in range(160, 200)]),
        "loan_batches": (_BATCH_FIELDS, _make_deliveries(rng)),
        "batch_lines": (
            {"file_name": string, "line_no": long, "line_text": string},
            _make_lines(),
        ),
        "score_log": (
            {
                "run_id": long,
                "model": string,
                "id": long,
                "score": double,
                "loss": integer,
                "scored_at": _TIMESTAMP_TYPE,
            },
            _make_scores(rng),
        ),
        "loan_labels": (
            {"id": long, "loss": integer, "reported_at": _TIMESTAMP_TYPE},
            _make_reports(rng),
        ),
        "scoring_runs": (
            {
                "run_id": long,
                "run_date": pa.date32(),
                "old_version": string,
                "border_text": string,
            },
            _make_runs(),
        ),
        "model_trees": (
            {
                "tree_id": long,
                "model": string,
                "features": pa.list_(string),
                "thresholds": pa.list_(double),
                "leaves": pa.list_(double),
            },
            _make_trees(rng),
        ),
    }
    for name, (fields, rows) in tables.items():
        schema = pa.schema(fields)
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        rng.shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
