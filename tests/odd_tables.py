"""Generate small edge-case tables. All data, including the malformed CSV lines, is synthetic."""

import datetime as dt
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.schema import HISTORY_FIELDS, ID_COLUMNS, ID_FIELDS, MEASURES

MAX_LONG, MIN_LONG = 2**63 - 1, -(2**63)

_WEEK_AND_ID_FIELDS = [
    ("semana", pa.int32()),
    *[(name, pa.int64()) for name in ID_COLUMNS],
]
_VALUE_FIELDS = [*_WEEK_AND_ID_FIELDS, *[(name, pa.int64()) for name in MEASURES]]

HISTORY_SCHEMA = pa.schema([("row_id", pa.int64()), *_VALUE_FIELDS])
REQUEST_SCHEMA = pa.schema([("id", pa.int64()), *_WEEK_AND_ID_FIELDS])
REVISION_SCHEMA = pa.schema(
    [
        ("revision_id", pa.int64()),
        ("row_id", pa.int64()),
        ("issued_at", pa.timestamp("us", "UTC")),
        *_VALUE_FIELDS,
    ]
)
LINE_SCHEMA = pa.schema(
    {"file_name": pa.string(), "line_no": pa.int64(), "line_text": pa.string()}
)
ORDER_SCHEMA = pa.schema(
    {
        "o_orderkey": pa.int64(),
        "o_custkey": pa.int64(),
        "o_orderstatus": pa.string(),
        "o_totalprice": pa.float64(),
        "o_orderdate": pa.timestamp("us"),
        "o_orderpriority": pa.string(),
    }
)
ITEM_SCHEMA = pa.schema(
    {
        "l_suppkey": pa.int64(),
        "l_extendedprice": pa.float64(),
        "l_returnflag": pa.string(),
        "l_linestatus": pa.string(),
    }
)

_TEXT_KEYS = ["a", "A", "a ", "", "é", "é", "overall", "1", None]
_EDGE_CASE_FIELDS = [
    *["", " ", "NA", " NA ", '"NA"', "na", '""'],
    *["+5", "-0", "007", " 3 ", '"4"', ' " 6 " ', str(MAX_LONG + 1), "1" * 23],
    *["?", "12x", "3.5", "1e2", '"1,200"', "1 2", "-", "\t7", "٣", "NaN", '"""8"""'],
]


def table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def build(seed: int = 0) -> dict[str, pa.Table]:
    rng = random.Random(seed)
    row_ids = [2**40 + 3 * i for i in range(900)]
    history = [(row_id, *_random_sale(rng)) for row_id in row_ids]
    history += [(row[0] + 1, *row[1:]) for row in history[:30]]
    requests = [(2**33 * i - 5, *_random_sale(rng, novelty=3)[:6]) for i in range(300)]
    orders = [
        (
            i,
            _random_key(rng, 8),
            _random_text_key(rng),
            _random_price(rng),
            _random_timestamp(rng),
            _random_text_key(rng),
        )
        for i in range(400)
    ]
    items = [
        (
            _random_key(rng, 5),
            _random_price(rng),
            _random_text_key(rng),
            _random_text_key(rng),
        )
        for _ in range(3000)
    ]
    return {
        "demand_history": table(history, HISTORY_SCHEMA),
        "demand_requests": table(rng.sample(requests, len(requests)), REQUEST_SCHEMA),
        "demand_revisions": table(_random_revisions(rng, row_ids), REVISION_SCHEMA),
        "history_csv": table(_random_csv_lines(rng, HISTORY_FIELDS), LINE_SCHEMA),
        "request_csv": table(
            _random_csv_lines(rng, ("Semana", *ID_FIELDS)), LINE_SCHEMA
        ),
        "orders": table(orders, ORDER_SCHEMA),
        "lineitem": table(items, ITEM_SCHEMA),
    }


def _random_key(rng: random.Random, n_values: int) -> int | None:
    """Return a skewed random key: about a third of the values in any column are the hot key 1."""
    return rng.choices(
        [1, rng.randrange(n_values), None, MAX_LONG, MIN_LONG], [33, 55, 6, 3, 3]
    )[0]


def _random_sale(rng: random.Random, novelty: int = 0) -> tuple:
    week = rng.choice([-1, 3, 4, 4, 7, 2**31 - 1, None])
    ids = [_random_key(rng, n_values + novelty) for n_values in (5, 3, 12, 250, 20)]
    sold = rng.choices(
        [rng.randrange(12), rng.randrange(400), -3, 2**33], [80, 16, 3, 1]
    )[0]
    returned = rng.choice([0, 0, 0, 1, 5, None])
    has_demand = ids[-1] != 13 and rng.random() > 0.05
    demand = sold + (ids[-1] or 0) % 7 if has_demand else None
    return week, *ids, rng.choices([sold, None], [9, 1])[0], returned, demand


def _random_revisions(rng: random.Random, row_ids: list[int]) -> list[tuple]:
    revised_ids = [*row_ids[:200], *range(-20, 20), *[row_ids[0]] * 100]
    rows = [
        (
            2**34 + i,
            rng.choice(revised_ids),
            _random_timestamp(rng),
            *_random_sale(rng, novelty=2),
        )
        for i in range(250)
    ]
    rows += rng.choices(rows, k=40)
    return rng.sample(rows, len(rows))


def _random_timestamp(rng: random.Random) -> dt.datetime | None:
    midnight = rng.choice([dt.datetime(2024, 3, 10), dt.datetime(1969, 12, 31)])
    return rng.choice(
        [None, *[midnight + dt.timedelta(microseconds=us) for us in (-1, 0, 1)]]
    )


def _random_text_key(rng: random.Random) -> str | None:
    return rng.choice(_TEXT_KEYS)


def _random_price(rng: random.Random) -> float | None:
    edge_case = rng.choice([None, math.nan, math.inf, -math.inf, -0.0, 0.0, 1e12])
    return rng.choices([rng.uniform(-50, 900), edge_case], [8, 2])[0]


def _random_csv_lines(rng: random.Random, fields: tuple[str, ...]) -> list[tuple]:
    long_note = '"' + 'café, ""olé"" ' * 1500 + '"'
    headers = {
        "plain.csv": list(fields),
        "Shuffled.csv": rng.sample(fields, len(fields)),
        "_quoted 10%+.csv": [f' "{name}" ' for name in fields],
        "～ notes.csv": [*fields[:2], "Nota", *fields[2:], '"a ""b"", c"', ""],
        "\U0001f4e6 twice.csv": [*fields, fields[2]],
        "lacking.csv": [fields[0], fields[1].lower(), *fields[2:]],
        "blank header.csv": [""],
    }
    lines = [("only header.csv", 1, ",".join(fields))]
    for file_name, header in headers.items():
        file_lines = [",".join(header)]
        for _ in range(90):
            sale = dict(zip(HISTORY_FIELDS, _random_sale(rng)))
            sale["Nota"] = rng.choices(["", '"x, y"', long_note], [10, 10, 1])[0]
            values = [sale.get(name.strip(' "'), rng.randrange(9)) for name in header]
            values = ["" if value is None else str(value) for value in values]
            if rng.random() < 0.3:
                values[rng.randrange(len(values))] = rng.choice(_EDGE_CASE_FIELDS)
            row_variants = [values, values[:3], [*values, "9"], [], [" "], header]
            file_lines += [
                ",".join(rng.choices(row_variants, [40, 2, 2, 2, 1, 1])[0])
            ] * rng.choice([1, 1, 2])
        first_line_no, step = rng.choice([(1, 1), (-7, 3), (2**40, 5000)])
        lines += [
            (file_name, first_line_no + step * i, text)
            for i, text in enumerate(file_lines)
        ]
    return rng.sample(lines, len(lines))
