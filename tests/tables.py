"""Small test tables. All transactions, trips and malformed lines here are synthetic."""

import os
import random
import time
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fitmill.layouts import CARD_FEATURES, COORDINATES
from fitmill.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

# The night daylight saving time starts in New York, skipping from 02:00 to 03:00.
START = datetime(2023, 3, 11, 22)

CARD_HEADER = ",".join(
    ["Time", *(name.capitalize() for name in CARD_FEATURES), "Class"]
)
RUNS = ["amber", "Amber", "007", "", "a/b=c d", "é", "～", "😀"]
FLAGS = ["Y", "y", " Y", "N\xa0", "Ｙ", "", "NO", "false", "0", "1", None]
IDS = [
    "",
    " padded ",
    "a,b",
    'in"side',
    '"quoted',
    "é",
    "id",
    "back\\slash",
    "null",
    "#hash",
]
NON_FINITE = ["nan", "-NaN", "+inf", "Infinity"]
NUMBERS = [*NON_FINITE, " 2\t", "\xa03", "5.", ".5", "1E-3", "+7", '"4"', '"1"2']
NOT_NUMBERS = [
    "",
    "n/a",
    "1d",
    "0x1p3",
    "1_000",
    "١",
    "1 2",
    "\x012",
    '"1,5"',
    '1"',
    "1e",
    "-",
]
TIMES = [
    "2023-03-12 02:30:00",
    "2023-3-4 7:5:9",
    "2023-03-04  07:05:09",
    " 2023-03-04 07:05:09",
    "2023-03-04 07:05",
    "3/4/2023 7:05",
    "03/04/2023\t07:05:09\xa0",
    "2023-02-30 00:00:00",
    "2023-03-04 24:00:00",
    "2023-03-04 07:05:60",
    "2023-03-04T07:05:09",
    "2023-03-04 07:05:09.5",
    "2023-03-04",
    "23/1/2023 06:48",
    "",
]


def arrow_schema(table):
    fields = (field.split() for field in SCHEMAS[table].split(", "))
    return pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])


TRIP_COLUMNS = arrow_schema("trips").names
UNLABELED_TRIP_COLUMNS = arrow_schema("unlabeled_trips").names[:-1]


def add_file(data_dir, table, rows, days_old=0):
    """Append a Parquet file to a table. Rows are dicts, or tuples in column order."""
    schema = arrow_schema(table)
    table_dir = Path(table_path(data_dir, table))
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    file_name = f"part-{len(list(table_dir.iterdir())):03}.parquet"
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / f".{file_name}")
    os.utime(table_dir / f".{file_name}", (time.time() - days_old * 86_400,) * 2)
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_tables(data_dir, n_files=1, **tables):
    """Write every table as `n_files` files. Tables not provided are written empty."""
    for table in SCHEMAS:
        for part in range(n_files):
            add_file(data_dir, table, tables.get(table, [])[part::n_files])
    return str(data_dir)


def card(rng, txn_id, **overrides):
    is_fraud = rng.random() < 0.15
    features = {name: rng.gauss(0.4 * is_fraud - 0.1, 1) for name in CARD_FEATURES}
    features["amount"] = rng.expovariate(0.01)
    time_s = rng.uniform(-1000, 200_000)
    return {
        "txn_id": txn_id,
        "time_s": time_s,
        **features,
        "class": int(is_fraud),
        **overrides,
    }


def make_trip(rng, trip_id, **overrides):
    route = [
        centre + rng.randint(0, 160) / 1000 for centre in (-38.5, 34.8, -38.5, 34.8)
    ]
    pickup = START + timedelta(seconds=rng.randrange(4 * 86_400))
    distance_degrees = abs(route[0] - route[2]) + abs(route[1] - route[3])
    duration = int(9000 * distance_degrees) + rng.randrange(300)
    return {
        "id": trip_id,
        "vendor_id": rng.choice([1, 1, 1, 2, 2, 17]),
        "pickup_datetime": pickup,
        "dropoff_datetime": pickup + timedelta(seconds=duration),
        "passenger_count": rng.randint(0, 8),
        **dict(zip(COORDINATES, route)),
        "store_and_fwd_flag": rng.choice(FLAGS) if rng.random() < 0.3 else "N",
        "trip_duration": duration + 20 * pickup.hour,
        **overrides,
    }


def _make_cards(rng):
    rows = [card(rng, txn_id) for txn_id in range(700)]
    for column in ("time_s", "v1", "v28", "amount"):
        for value in (None, nan, inf, -inf, 0.0, 900.0):
            rows.append(card(rng, len(rows), **{column: value}))
    rows += [
        card(rng, 1000 + i, **{"class": label})
        for i, label in enumerate([None, 2, -1] * 7)
    ]
    rows += [{**rows[0], "txn_id": -1}, {**rows[0], "txn_id": 2**62}, {"txn_id": 2000}]
    return rows


def _make_edge_case_trips(rng, id_prefix):
    cases = [{column: None} for column in TRIP_COLUMNS[1:]]
    cases += [{column: value} for column in COORDINATES for value in (nan, inf, 0.0)]
    for route in ((0.0, 0.0, 180.0, 0.0), (1.0, 2.0, 1.0, 2.0), (nan, inf, 0.0, 0.0)):
        cases.append(dict(zip(COORDINATES, route)))
    cases += [{"trip_duration": seconds} for seconds in (0, -5, 86_400)]
    return [
        make_trip(rng, f"{id_prefix}{i}", **overrides)
        for i, overrides in enumerate(cases)
    ]


def _make_trips(rng):
    rows = [
        make_trip(rng, trip_id) for trip_id in [*IDS, "line\nbreak", "crlf\r\n", "cr\r"]
    ]
    rows += _make_edge_case_trips(rng, "odd") + [
        make_trip(rng, f"t{i}") for i in range(2500)
    ]
    return rows + rows[:60] + [rows[70]] * 300


def _make_unlabeled_trips(rng):
    rows = _make_edge_case_trips(rng, "u") + [
        make_trip(rng, f"u{rng.randrange(60)}") for _ in range(200)
    ]
    versions = [
        {**row, "sent_at": START + timedelta(hours=rng.randrange(6))} for row in rows
    ]
    return versions + versions[:20]


def _make_skewed_scores(rng, keys, edge_values, sample_value):
    """Generate (key, run, value, scored_at) rows with about a third skewed to the first key."""
    rows = []
    for _ in range(2400):
        key = keys[0] if rng.random() < 1 / 3 else rng.choice(keys)
        value = rng.choice(edge_values) if rng.random() < 0.2 else sample_value()
        run = rng.choice(RUNS)
        delay = timedelta(minutes=50 * rng.randrange(9))
        rows.append((key, run, value, START + delay))
    return [
        *rows,
        *rows[:30],
        (keys[1], "lonely", 1.0, START),
        (keys[1], "blank", nan, START),
    ]


def to_line_rows(files):
    """Build line table rows. Line numbers have gaps and arbitrary starts, as both are allowed."""
    return [
        (file_name, len(file_name) - 8 + 2 * i, line)
        for file_name, lines in files.items()
        for i, line in enumerate(lines)
    ]


def make_card_line(rng, **overrides):
    return ",".join(
        str(value) for value in list(card(rng, 0, **overrides).values())[1:]
    )


def make_trip_line(rng, columns, **overrides):
    row = {**make_trip(rng, f"f{rng.randrange(999)}"), **overrides}
    return ",".join("" if row.get(name) is None else str(row[name]) for name in columns)


def _quote(text):
    return '"' + text.replace('"', '""') + '"'


def _make_card_files(rng):
    valid = [make_card_line(rng) for _ in range(300)]
    quoted = ",".join(map(_quote, valid[0].split(",")))
    files = {
        "plain.csv": [CARD_HEADER, *valid, CARD_HEADER, valid[0], valid[1] + ",1e5"],
        "spelled.csv": [
            "any header",
            *(make_card_line(rng, v3=text) for text in NUMBERS),
        ],
        "quoted.csv": [
            CARD_HEADER,
            quoted,
            quoted[:-1],
            make_card_line(rng, **{"class": 2}),
        ],
        "header_only.csv": [CARD_HEADER],
        "numeric_header.csv": [valid[2], valid[3], valid[2]],
        "blank_header.csv": ["", valid[4], ""],
        "blank.csv": [CARD_HEADER, valid[5], ""],
        "short.csv": [CARD_HEADER, valid[6], valid[6].rpartition(",")[0], "1,2"],
        "extra.csv": [CARD_HEADER, valid[7] + ",checked"],
        "other_header.csv": [CARD_HEADER, valid[8], CARD_HEADER.lower()],
        "wide_ints.csv": [
            "a,b,c,d",
            "2147483647,2147483648,9223372036854775808,-2147483648",
        ],
    }
    for i, text in enumerate(NOT_NUMBERS):
        files[f"junk{i}.csv"] = [CARD_HEADER, valid[i], make_card_line(rng, v9=text)]
    return to_line_rows(files)


def _make_trip_files(rng, columns, n_regular_rows):
    def make_body(column_order, n_rows):
        cases = [{}] * n_rows + [{"pickup_datetime": text} for text in TIMES]
        cases += [{"id": _quote(text)} for text in IDS] + [
            {"id": '"unclosed'},
            {"id": 'a"b'},
        ]
        cases += [dict(zip(COORDINATES, (0, 0, 180, 0)))]
        for column in ("passenger_count", "pickup_latitude", "trip_duration"):
            cases += [{column: text} for text in NUMBERS + NOT_NUMBERS]
        lines = [make_trip_line(rng, column_order, **overrides) for overrides in cases]
        too_long = lines[1] + ",extra"
        too_short = lines[2].rpartition(",")[0]
        return [*lines, lines[0], too_long, too_short, "", " ", "# note"]

    header = ",".join(columns)
    reversed_columns = columns[::-1]
    incomplete_columns = [name for name in columns if name != "passenger_count"]
    return to_line_rows(
        {
            "plain.csv": [
                header,
                *make_body(columns, n_regular_rows),
                header,
                header.upper(),
            ],
            "backwards.csv": [
                ",".join(f" {name.upper()}\t" for name in reversed_columns),
                *make_body(reversed_columns, 9),
            ],
            "quoted.csv": [
                ",".join(map(_quote, columns)) + ",Vendor_Id",
                *make_body(columns, 9),
            ],
            "lacking.csv": [
                ",".join(incomplete_columns),
                *make_body(incomplete_columns, 9),
            ],
            "header_only.csv": [header],
            "no_header.csv": make_body(columns, 9),
            "blank_header.csv": ["", make_trip_line(rng, columns)],
        }
    )


def _make_linear_weights(rng):
    rows = [
        ("full", term, rng.gauss(0, 0.3)) for term in [*CARD_FEATURES[:-1], "intercept"]
    ]
    rows += [
        ("partial é", "v1", 2.0),
        ("partial é", "v2", nan),
        ("partial é", "intercept", inf),
    ]
    return [
        *rows,
        ("full", "amount", 0.001),
        ("partial é", "V3", 9.0),
        ("zero", "unknown", 1.0),
    ]


_TREE_NODES = [
    *[("sound", 1, 9, 7.0, 1.0), ("sound", 2, 7, 12.0, 2.0), ("sound", 3, 6, 0.0, 3.0)],
    *[
        ("sound", 4, 2, -38.42, 4.0),
        ("sound", 5, None, None, 500.5),
        ("sound", 6, 1, 2.0, 600.0),
    ],
    *[
        ("sound", 7, None, None, 1e7),
        ("sound", 8, None, None, 1e-5),
        ("sound", 9, 1, None, 900.0),
    ],
    *[
        ("broken", 1, 0, 1.0, 1.0),
        ("broken", 2, 10, 1.0, 2.0),
        ("broken", 3, 1, 3.0, 3.0),
    ],
    *[
        ("broken", 4, None, None, 4.0),
        ("broken", 5, None, None, 5.0),
        ("broken", 6, 0, 0.0, 6.0),
    ],
    *[
        ("nan/é", 1, 3, nan, 1.0),
        ("nan/é", 2, None, None, 2.0),
        ("nan/é", 3, None, None, 3.0),
    ],
    *[("lone", 1, None, None, 840.0), ("rootless", 2, None, None, 2.0)],
]


def make_edge_case_tables():
    """Build all tables with nulls, non-finite values, duplicates, hot keys and malformed lines."""
    rng = random.Random(7)
    cards, trips = _make_cards(rng), _make_trips(rng)
    txn_ids = [row["txn_id"] for row in cards[:250] + cards[690:]] + [77_777]
    trip_ids = [row["id"] for row in trips[70:300] + trips[:70]] + ["unknown"]
    edge_margins = [None, nan, inf, 0.0, -0.0, 1.0, 800.0, -800.0]
    tables = {
        "card_transactions": cards,
        "trips": trips,
        "unlabeled_trips": _make_unlabeled_trips(rng),
        "card_lines": _make_card_files(rng),
        "trip_lines": _make_trip_files(rng, TRIP_COLUMNS, 2000),
        "unlabeled_trip_lines": _make_trip_files(rng, UNLABELED_TRIP_COLUMNS, 50),
        "fraud_scores": _make_skewed_scores(
            rng, txn_ids, edge_margins, lambda: rng.gauss(-1, 2)
        ),
        "trip_estimates": _make_skewed_scores(
            rng, trip_ids, [None, nan, -inf, 600.0], lambda: rng.uniform(0, 2000)
        ),
        "linear_weights": _make_linear_weights(rng),
        "tree_nodes": list(_TREE_NODES),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def write_awkward_tables(data_dir):
    return write_tables(data_dir, n_files=3, **make_edge_case_tables())
