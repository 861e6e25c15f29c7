"""Small campaign tables. Every row is made up for the tests, and much of the text is corrupted on purpose."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tabclass.campaign import CATEGORICAL, COLUMNS, FEATURE_FIELDS, FIELDS

NAN, INF = float("nan"), float("inf")
START_TIME = datetime(2023, 1, 1)

# The last two sort one way by code point and the other way in UTF-16.
EDGE_CASE_JOBS = [
    "",
    "NA",
    " cook",
    "Cook",
    'say "hi", then',
    "it's",
    "a\\b",
    "${x}",
    "\uff5e",
    "\U0001f600",
]
INVALID_NUMBERS = [
    "forty",
    "7d",
    "1 2",
    "--3",
    "0x1F",
    "\u0664\u0662",
    "NaN",
    "Infinity",
    "1e999",
    " ",
    "4\t",
]

_ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}
_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_CALL_SCHEMA = {field.name: _ARROW_TYPES[field.data_type] for field in FIELDS}
SCHEMAS = {
    "contacts": {"row_id": _ID, "branch_id": _ID, "called_at": _TIME, **_CALL_SCHEMA},
    "positional_records": {"record_id": _ID, "cells": pa.list_(_TEXT)},
    "csv_lines": {
        "file_id": _ID,
        "line_no": _ID,
        "line_text": _TEXT,
        "arrived_at": _TIME,
    },
    "column_batches": {"batch_id": _ID, "raw_name": _TEXT, "cells": pa.list_(_TEXT)},
    "prospects": {
        **dict.fromkeys(("request_id", "prospect_id", "branch_id"), _ID),
        **dict.fromkeys(("sent_at", "arrived_at"), _TIME),
        **_CALL_SCHEMA,
    },
    "outcomes": {
        "outcome_id": _ID,
        "prospect_id": _ID,
        "y": _TEXT,
        "decided_at": _TIME,
        "arrived_at": _TIME,
    },
    "label_pairs": {
        "pair_id": _ID,
        "scorer": _TEXT,
        "branch_id": _ID,
        "scored_at": _TIME,
        "actual": _TEXT,
        "guess": _TEXT,
    },
    "saved_trees": {
        "model_id": _ID,
        **dict.fromkeys(("node_path", "feature", "category"), _TEXT),
        "threshold": pa.float64(),
        "node_class": _TEXT,
        "yes_share": pa.float64(),
    },
}

_random = random.Random(7)


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    # A running stream must never see half a file, and it ignores names that start with a dot.
    pending = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name])), pending)
    pending.rename(path)


def write(folder: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


def make_call(**fixed) -> dict:
    """A labelled call whose class follows its duration and job, with some noise."""
    row = {name: _random.choice(["no", "yes", "unknown"]) for name in CATEGORICAL}
    numbers = {"bigint": [0, 1, 999], "double": [-1.5, 0.0, 4.25]}
    row |= {
        f.name: _random.choice(numbers[f.data_type])
        for f in FEATURE_FIELDS
        if f.is_number
    }
    row.update(age=_random.randrange(20, 70, 5), duration=_random.randrange(0, 600, 25))
    row["job"] = _random.choice(["cook", "clerk"] * 12 + EDGE_CASE_JOBS)
    rule = (
        "yes"
        if row["duration"] > 400 or (row["job"] == "cook" and row["age"] > 50)
        else "no"
    )
    row["y"] = _random.choice([rule] * 24 + ["yes", "later", "NA", ""])
    return {name: row[name] for name in COLUMNS} | fixed


def format_csv_line(cells, quote_all: bool = False) -> str:
    def field(text: str) -> str:
        needs_quotes = quote_all or "," in text or '"' in text
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(field(str(cell)) for cell in cells)


def _make_cells(**fixed) -> list[str | None]:
    return [
        None if value is None else str(value) for value in make_call(**fixed).values()
    ]


def _make_edge_case_cells() -> list[list[str | None]]:
    whole = [
        " 41 ",
        "+7",
        "-0",
        "56.0",
        "56.00",
        "5.5",
        "1e2",
        "9" * 18,
        "9" * 19,
        "",
        None,
        "NA",
    ]
    decimal = ["4.", ".5", "-1E-3", "+2e+2", ".", "e5", "1" * 400, "", None]
    return [
        *(_make_cells(age=text) for text in whole + INVALID_NUMBERS),
        *(_make_cells(euribor3m=text) for text in decimal + INVALID_NUMBERS),
        *(
            _make_cells(job=text)
            for text in [None, '"' * 3_000, "a\rb", *EDGE_CASE_JOBS]
        ),
    ]


def _with_duplicates(rows: list[dict]) -> list[dict]:
    return rows + rows[::4] + rows[:1] * (len(rows) // 2)


def _day_to_timestamp(days: float | None) -> datetime | None:
    return None if days is None else START_TIME + timedelta(days=days)


def _make_contacts() -> list[dict]:
    calls = [make_call() for _ in range(110)]
    calls += [make_call(**{name: None}) for name in ("age", "job", "euribor3m", "y")]
    calls += [make_call(euribor3m=value) for value in (NAN, INF, -INF, -0.0)]
    calls += [
        make_call(duration=2**62),
        make_call(duration=2**62 + 1),
        make_call(age=-5),
    ]
    calls += [calls[0], calls[1] | {"y": "later"}]
    return [
        {
            "row_id": 3 * no - 10,
            "branch_id": _random.choice([1] * 6 + [2, 2, -3, None, 100 + no]),
            "called_at": _day_to_timestamp(
                _random.choice([0, 89.999, 90, 120, 300, 364.5, 365, None])
            ),
            **row,
        }
        for no, row in enumerate(calls)
    ]


def _make_positional_records() -> list[dict]:
    lists = [
        _make_cells(),
        None,
        [],
        _make_cells()[:-1],
        [*_make_cells(), "x"],
        _make_cells(age="4\n"),
        *_make_edge_case_cells(),
    ]
    return _with_duplicates(
        [{"record_id": no, "cells": cells} for no, cells in enumerate(lists)]
    )


def _make_csv_lines() -> list[dict]:
    names = [field.raw_name for field in FIELDS]
    header = format_csv_line(names)
    good = [format_csv_line(_make_cells()) for _ in range(40)]
    odd = [
        format_csv_line(cell or "" for cell in cells)
        for cells in _make_edge_case_cells()
    ]
    broken = [
        "",
        header,
        good[0][:30],
        good[0] + ",",
        '"' + good[0],
        'a"b' + good[0],
        "\ufeff" + good[0],
    ]
    files = [
        [header, *good, good[0], *odd, *broken],
        [
            "\ufeff" + format_csv_line(names, True),
            format_csv_line(_make_cells(job="NA"), True),
            format_csv_line(_make_cells(), True),
        ],
        [
            format_csv_line([*names[::-1], "note", "note"]),
            format_csv_line([*_make_cells()[::-1], "a,b", ""]),
        ],
        [format_csv_line(names[:-1]), format_csv_line(_make_cells()[:-1])],
        [format_csv_line(names[1:]), format_csv_line(_make_cells()[1:])],
        [header + ",age", good[1] + ",5"],
        [header + ",y", good[2] + ",no"],
        ['"' + header, good[3]],
        [None, header, good[4]],
        ["", header, good[5]],
        [header],
        [""],
        ["only", "1", "", "NA", "2.0"],
    ]
    lines = [
        {
            "file_id": file_id,
            "line_no": no,
            "line_text": text,
            "arrived_at": _day_to_timestamp(file_id),
        }
        for file_id, texts in enumerate(files)
        for no, text in enumerate(texts)
        if text is not None
    ]
    return _with_duplicates(lines)


def _make_column_batches() -> list[dict]:
    def by_column(records: list[list]) -> dict[str, list]:
        return {
            field.raw_name: [cells[no] for cells in records]
            for no, field in enumerate(FIELDS)
        }

    five = by_column([_make_cells() for _ in range(5)])
    batches = [
        five | {"y": ["unknown"], "lead source": ["web"] * 9},
        by_column(_make_edge_case_cells()),
        by_column([_make_cells()] * 4),
        by_column([]),
        five | {"age": five["age"][:2]},
        five | {"job": []},
        {
            name.replace("age", "Age"): cells
            for name, cells in five.items()
            if name != "default"
        },
        {"y": ["no"]},
    ]
    lists = [
        {"batch_id": batch_id, "raw_name": name, "cells": cells}
        for batch_id, columns in enumerate(batches)
        for name, cells in columns.items()
    ]
    return _with_duplicates(lists)


def _make_prospects() -> list[dict]:
    odd = [
        {"job": "pilot"},
        {"job": None, "loan": "maybe"},
        {"age": None},
        {"euribor3m": NAN, "job": "new"},
    ]
    requests = [
        {
            "request_id": no,
            "prospect_id": _random.choice(
                [None, 1, 1, 1, no % 9, 10 + no, 10 + no, 10 + no]
            ),
            "branch_id": _random.choice([1] * 8 + [2, None]),
            "sent_at": _day_to_timestamp(
                _random.choice([None, 0, 10, 10, 29.5, 40, 70])
            ),
            "arrived_at": _day_to_timestamp(_random.randrange(100)),
            **make_call(y="unknown", **_random.choice([{}] * 16 + odd)),
        }
        for no in range(100)
    ]
    return _with_duplicates(requests)


def _outcomes() -> list[dict]:
    outcomes = [
        {
            "outcome_id": no,
            "prospect_id": _random.choice(
                [None, 1, 1, no % 9, 10 + no, 10 + no, 10 + no, 999]
            ),
            "y": _random.choice(["yes", "no", "no", "no", "Yes", None]),
            "decided_at": _day_to_timestamp(
                _random.choice([None, -1, 10, 30, 40, 40.00001, 59.5, 100])
            ),
            "arrived_at": _day_to_timestamp(_random.randrange(100)),
        }
        for no in range(100)
    ]
    return _with_duplicates(outcomes)


def _make_label_pairs() -> list[dict]:
    classes = {
        "mixed": (
            ["no", "no", "yes", "never guessed", None],
            ["no", "no", "yes", "Yes", " no", "", None],
        ),
        "one class": (["no"], ["no"]),
        "always wrong": (["no"], ["yes"]),
        "unjudged": ([None], ["no"]),
    }
    pairs = [
        {
            "pair_id": no,
            "scorer": scorer,
            "branch_id": _random.choice([1, 1, 2, None]),
            "scored_at": _day_to_timestamp(_random.choice([0, 0.99999, 1, 50])),
            "actual": _random.choice(classes[scorer][0]),
            "guess": _random.choice(classes[scorer][1]),
        }
        for no, scorer in enumerate([*classes, "mixed", "mixed", "mixed"] * 12)
    ]
    return _with_duplicates(pairs)


def _make_saved_trees() -> list[dict]:
    leaf = (None, None, None)
    ladder = {"T" + "R" * step: ("duration", None, 25.0 * step) for step in range(20)}
    ladder |= {path + "L": leaf for path in ladder} | {"T" + "R" * 20: leaf}
    odd = {
        "T": ("duration", None, 400.0),
        "TL": ("job", "cook", 0.5),
        "TLL": ("job", "it's", 0.0),
        "TLLL": ("loan", "yes", 1.5),
        "TLLLL": ("housing", None, 0.5),
        "TLLLLL": ("duration", None, 100.0),
        "TLLLLLL": leaf,
        "TLLLR": leaf,
        "TLLR": (None, None, 3.0),
        "TLR": ("age", None, 50.0),
        "TLRL": ("euribor3m", None, None),
        "TLRLL": leaf,
        "TLRR": leaf,
        "TR": ("month", "no", -1.0),
        "TRR": ("job", "", 0.5),
        "TRRR": leaf,
        "TRLL": leaf,
    }
    trees = {1: {"T": leaf}, 2: ladder, 3: odd, 4: {"TL": leaf}}

    def node_class(model_id: int, path: str) -> str:
        leans_yes = len(path) > 18 if model_id == 2 else path.startswith(("TR", "TLRR"))
        return "yes" if leans_yes else "no"

    return [
        {
            "model_id": model_id,
            "node_path": path,
            **dict(zip(("feature", "category", "threshold"), test)),
            "node_class": node_class(model_id, path),
            "yes_share": _random.choice([0.0, 0.125, 0.3, 0.7, 1.0]),
        }
        for model_id, nodes in trees.items()
        for path, test in nodes.items()
    ]


TABLES = {
    "contacts": _make_contacts(),
    "positional_records": _make_positional_records(),
    "csv_lines": _make_csv_lines(),
    "column_batches": _make_column_batches(),
    "prospects": _make_prospects(),
    "outcomes": _outcomes(),
    "label_pairs": _make_label_pairs(),
    "saved_trees": _make_saved_trees(),
}
