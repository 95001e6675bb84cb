import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pytest
from pyspark.sql.functions import col, expr, lit

from fitmill.llm.feistel import permute
from fitmill.llm.pseudonyms import pseudonymise
from fitmill.llm.queries import pseudonymised_texts
from fitmill.llm.tables import read_table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_clashing_columns_survive,
    make_df,
    get_executed_plan,
    with_clashing_columns,
)

# The key and all PII values in this module are synthetic.
KEY = "test key"
PII_SAMPLES = {
    "Jo.Doe_7@mail.example.com": "email",
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "667-65-4321": "ssn",
    "+1 (212) 555-0147": "phone",
    "212.555.0147": "phone",
    "(152) 555-0147": "phone",
    "+44 20 7946 0958": "international_phone",
    "192.0.2.17": "ip",
    "1999-12-31": "date",
    "12/31/1999": "date",
    "31.12.1999": "date",
}
INVALID_PII = (
    "4111111111111112 GB83WEST12345698765432 666-65-4321 192.0.2.256 1.2.3.4.5 2023-02-30 "
    "x4111111111111111 version 4.0. 1234567 3.4111111111111111 a@b"
)


def shape(value):
    return re.sub(r"\d", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", value)))


def digits(value):
    return re.sub(r"\D", "", value)


def passes_luhn(value):
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits(value)))
    )
    return sum(sum(divmod(n, 10)) for n in weighted_digits) % 10 == 0


def run_pseudonymisation(spark, texts, key=KEY, undo=False):
    rows = pseudonymise(
        make_df(spark, enumerate(texts)).repartition(2), key, undo=undo
    ).collect()
    return [row.text for row in sorted(rows)]


@pytest.fixture(scope="module")
def pseudonyms(spark):
    return dict(zip(PII_SAMPLES, run_pseudonymisation(spark, PII_SAMPLES)))


def test_feistel_network_permutes_entire_domain(spark):
    symbols = expr("array(id % 3, id div 3 % 10, id div 30)")
    radixes, tweak = lit([3, 10, 7]), lit("tweak")
    permuted_df = spark.range(210).select(
        symbols, permute(symbols, radixes, KEY, tweak, False)
    )
    round_trip_df = permuted_df.toDF("old", "new").select(
        "*", permute(col("new"), radixes, KEY, tweak, True)
    )
    old, new, restored = zip(*round_trip_df.collect())
    assert sorted(new) == sorted(old) and restored == old
    assert sum(before == after for before, after in zip(old, new)) < 8


def test_pseudonyms_preserve_format_and_validity(pseudonyms):
    assert all(
        new != old and shape(new) == shape(old) for old, new in pseudonyms.items()
    )
    for old, new in pseudonyms.items():
        if PII_SAMPLES[old] == "card":
            assert passes_luhn(new)
        if PII_SAMPLES[old] == "iban":
            rotated = (new[4:] + new[:4]).replace(" ", "")
            assert int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1
    assert IPv4Address(pseudonyms["192.0.2.17"])


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert digits(pseudonyms["4111-1111-1111-1111"]) == pseudonyms["4111111111111111"]
    assert digits(pseudonyms["+1 (212) 555-0147"]) == "1" + digits(
        pseudonyms["212.555.0147"]
    )
    date_formats = {
        "1999-12-31": "%Y-%m-%d",
        "12/31/1999": "%m/%d/%Y",
        "31.12.1999": "%d.%m.%Y",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonyms[old], fmt)
                for old, fmt in date_formats.items()
            }
        )
        == 1
    )


def test_embedded_pii_is_replaced_and_restored_only_with_correct_key(spark, pseudonyms):
    def make_text(values):
        return f"{LONG_TEXT} é({'), ('.join(values)}). {INVALID_PII}"

    original = make_text(PII_SAMPLES)
    expected = make_text(pseudonyms.values())
    actual = pseudonymise(make_df(spark, [(1, original)]), KEY).first()
    assert (actual.text, actual.replaced_kinds) == (
        expected,
        list(PII_SAMPLES.values()),
    )
    assert run_pseudonymisation(spark, [expected], undo=True) == [original]
    assert run_pseudonymisation(spark, [expected], "another key", undo=True) != [
        original
    ]


def test_distinct_dates_get_distinct_pseudonyms(spark):
    dates = [
        str(date(1900, 1, 1) + timedelta(offset))
        for offset in (*range(0, 73049, 50), 73048)
    ]
    actual = {date.fromisoformat(new) for new in run_pseudonymisation(spark, dates)}
    assert (
        len(actual) == len(dates)
        and 1900 <= min(actual).year <= max(actual).year <= 2099
    )


def test_pii_free_edge_case_rows_pass_through_without_python_udf_or_shuffle(spark):
    documents_df = with_clashing_columns(make_df(spark, EDGE_CASE_ROWS).coalesce(1))
    result_df = pseudonymise(documents_df, KEY)
    rows = result_df.collect()
    assert [row[:2] for row in rows] == EDGE_CASE_ROWS and all(
        row.replaced_kinds == [] for row in rows
    )
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Exchange" not in get_executed_plan(result_df)
    assert_clashing_columns_survive(rows)


def test_replaces_all_pii_in_sample_documents(spark, sample_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+"
    )
    original_texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    rows = pseudonymised_texts(spark, sample_dir).collect()
    assert sum(row.n_replaced for row in rows) > 50
    for doc_id, text, n_replaced in rows:
        matches = pii_pattern.findall(original_texts[doc_id])
        pii_values = [
            value for value in matches if not value.isdigit() or passes_luhn(value)
        ]
        assert n_replaced == len(pii_values) and not any(
            value in text for value in pii_values
        )
        assert pii_pattern.sub("", text) == pii_pattern.sub("", original_texts[doc_id])
