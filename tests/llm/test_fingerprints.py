import pytest
from pyspark.sql.functions import col, lit

from fitmill.llm.fingerprints import (
    sketch_to_hex,
    containment,
    fingerprint_documents,
    sketch_from_hex,
    merge_sketches,
    jaccard_similarity,
    sketch,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_clashing_columns_survive,
    make_df,
    get_executed_plan,
    make_random_text,
    with_clashing_columns,
)


def evaluate_pair(spark, first, second, *columns):
    texts_df = make_df(spark, [(first, second)], "first string, second string")
    sketches_df = texts_df.withColumns(
        {"a": sketch(col("first")), "b": sketch(col("second"))}
    )
    return tuple(sketches_df.select(*columns).first())


def test_sketch_contains_all_shingle_hashes_below_threshold(spark):
    scaled, unscaled = evaluate_pair(
        spark, LONG_TEXT, "", "a", sketch(col("first"), scale=1)
    )
    assert len(unscaled) == len(LONG_TEXT.split()) - 4
    assert scaled == sorted(value for value in unscaled if value < 2**60)


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    a, b = col("a"), col("b")
    half_quoted = (
        " ".join(LONG_TEXT.split()[-1000:]) + " " + make_random_text(1000, "new")
    )
    a_in_b, b_in_a, jaccard = evaluate_pair(
        spark,
        half_quoted,
        LONG_TEXT,
        containment(a, b),
        containment(b, a),
        jaccard_similarity(a, b),
    )
    assert a_in_b == pytest.approx(0.5, abs=0.1)
    assert b_in_a == pytest.approx(1 / 60, abs=0.005) and jaccard < b_in_a


def test_sketches_merge_and_downsample(spark):
    words = make_random_text(900, 0).split()
    first = " ".join(words[:504])
    second = " ".join(words[500:])
    full_text = lit("\n ".join(words))
    for scale in (8, 32):
        merged = merge_sketches(col("a"), col("b"), scale)
        assert evaluate_pair(
            spark, first, second, merged == sketch(full_text, scale)
        ) == (True,)


@pytest.mark.parametrize(
    "first, second, likeness",
    [
        (None, "", 1),
        ("", "a b", 0),
        ("a b", None, 0),
        ("a b", " a\tb ", 1),
        ("a b", "b a", 0),
    ],
)
def test_similarity_is_defined_for_empty_and_short_texts(
    spark, first, second, likeness
):
    a, b = col("a"), col("b")
    assert (
        evaluate_pair(spark, first, second, containment(a, b), jaccard_similarity(a, b))
        == (likeness,) * 2
    )


def test_edge_case_fingerprints_depend_only_on_text_and_use_no_python_udf(spark):
    sketches_df = fingerprint_documents(
        with_clashing_columns(make_df(spark, EDGE_CASE_ROWS).repartition(2))
    )
    rows = sketches_df.withColumn(
        "reread", sketch_from_hex(sketch_to_hex(col("sketch")))
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        row.reread == row.sketch for row in rows
    )
    texts = {(row.text or "").strip() for row in rows}
    assert len({tuple(row.sketch) for row in rows}) == len(texts)
    assert "Python" not in get_executed_plan(sketches_df)
    assert_clashing_columns_survive(rows)
    assert fingerprint_documents(make_df(spark, [])).collect() == []
