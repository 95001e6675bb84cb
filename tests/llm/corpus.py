"""Small test corpora. All texts, names, addresses and numbers in these tests are synthetic."""

import random

from pyspark.sql.functions import lit

from fitmill.operators.frames import create_small_dataframe

# Column names that collide with the operators' internal temporary columns.
CLASHING_COLUMNS = (
    "doc_order",
    "Text_Hash",
    "group_salt",
    "node",
    "first",
    "name",
    "n",
    "spans",
    "a.b`c",
)


def make_random_text(n_words, seed):
    """Generate a random word sequence that is unlikely to match that of any other seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(50_000)}" for _ in range(n_words))


LONG_TEXT = "\n".join(make_random_text(20, f"long {line}") for line in range(3000))
SHARED_TEXT = "\n".join(make_random_text(10, f"shared {line}") for line in range(4))

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n "),
    (4, "one"),
    (5, SHARED_TEXT),
    (5, SHARED_TEXT),
    (6, SHARED_TEXT),
    (7, make_random_text(30, "first of two under one id")),
    (7, make_random_text(30, "second of two under one id")),
    (8, LONG_TEXT),
    (9, "x" * 100_000),
    (10, "Ünï\u00a0cödé 語 😀 \x00 end"),
    (-11, make_random_text(25, "negative id")),
    (None, SHARED_TEXT),
    (None, make_random_text(25, "no id")),
    (None, None),
]


def make_df(spark, rows, schema="doc_id bigint, text string"):
    return create_small_dataframe(spark, rows, schema)


def with_clashing_columns(df):
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def assert_clashing_columns_survive(rows):
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
