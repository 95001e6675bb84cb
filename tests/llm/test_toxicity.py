import random
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import (
    avg,
    concat_ws,
    expr,
    lit,
    spark_partition_id,
    udf,
    xxhash64,
)

from fitmill.llm import toxicity
from fitmill.llm.factorization import FactorizationMachine, Training
from fitmill.llm.queries import toxicity_scores
from fitmill.llm.ragged import RaggedArray
from fitmill.llm.tables import read_table
from fitmill.llm.toxicity import (
    SampleLimits,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    extract_term_sets,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_clashing_columns_survive,
    make_df,
    make_random_text,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"

# Synthetic insults and groups. Each insult is toxic with one group and non-toxic with the other.
PHRASE_LABELS = {
    "grubby elves": 1,
    "grubby trolls": 0,
    "dainty trolls": 1,
    "dainty elves": 0,
}


@pytest.fixture(scope="module")
def examples(spark):
    phrases = random.Random(0).choices(list(PHRASE_LABELS), k=600)
    texts = [
        (i, f"{make_random_text(8, i)} {phrase}.") for i, phrase in enumerate(phrases)
    ]
    labels = [(i, PHRASE_LABELS[phrase]) for i, phrase in enumerate(phrases)]
    edge_case_labels = [(None, 1), (0, None), (1, 7), (10_000, 1), labels[2]]
    return make_df(spark, texts + [(None, None), texts[3]]), make_df(
        spark, labels + edge_case_labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples, SampleLimits(max_examples=400))


def collect_predictions(spark, model):
    scored_df = score_toxicity(make_df(spark, enumerate(PHRASE_LABELS)), model)
    return {row.text: row.predicted for row in scored_df.collect()}


def test_probabilities_match_formula_and_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = [rng.normal(size=shape) for shape in (1, 5, (5, 3))]
    fm = FactorizationMachine(*parameters)
    term_lists = [[0, 2, 3], [], [1, 2]]
    labels = [1, 0, 0]
    term_sets = RaggedArray.of_sizes(np.array(sum(term_lists, [])), [3, 0, 2])

    def compute_probabilities():
        interactions = [
            sum(fm.factors[i] @ fm.factors[j] for i, j in combinations(terms, 2))
            for terms in term_lists
        ]
        linear = [fm.weights[terms].sum() for terms in term_lists]
        return 1 / (1 + np.exp(-fm.intercept - linear - interactions))

    def compute_loss():
        return -np.log(
            np.where(labels, compute_probabilities(), 1 - compute_probabilities())
        ).sum()

    assert fm.probabilities(term_sets) == pytest.approx(compute_probabilities())
    for values, gradient in zip(parameters, fm.gradients(term_sets, np.array(labels))):
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-3
            )


def plain_terms(words):
    unique_words = {word.encode() for word in words}
    stem_counts = Counter(
        word[:n] for word in unique_words for n in (4, 6) if len(word) >= n
    )
    return unique_words | {
        (stem, i) for stem, n in stem_counts.items() for i in range(min(n, 3))
    }


@given(
    st.lists(st.lists(st.text("aé", min_size=1, max_size=6), max_size=12), min_size=1)
)
def test_term_sets_match_reference_words_and_stems(word_lists):
    actual = extract_term_sets(pa.array([" ".join(words) for words in word_lists]))
    expected = list(map(plain_terms, word_lists))
    assert actual.sizes.tolist() == list(map(len, expected))
    for i, j in combinations(range(len(expected)), 2):
        assert len(np.intersect1d(actual[i], actual[j])) == len(
            expected[i] & expected[j]
        )


def test_flags_multiple_forms_of_insult_stem_but_not_single_form(spark):
    def make_text(seed, n_forms):
        # Each form of the synthetic insult has a unique suffix.
        return " ".join(
            [make_random_text(8, seed), *(f"grubbl{seed}x{i}" for i in range(n_forms))]
        )

    texts = [(i, make_text(i, (0, 1, 3)[i % 3])) for i in range(300)]
    labels = [(i, int(i % 3 == 2)) for i in range(300)]
    fitted = fit_toxicity(make_df(spark, texts), make_df(spark, labels, LABEL_SCHEMA))
    unseen = pa.array(
        [make_text(1000, 1), " ".join([make_text(1001, 1)] * 5), make_text(1002, 4)]
    )
    assert (fitted.scores(unseen).to_numpy() >= 0.5).tolist() == [False, False, True]


def test_learns_interactions_that_linear_model_cannot(spark, examples, model):
    assert collect_predictions(spark, model) == PHRASE_LABELS
    linear_model = fit_toxicity(*examples, training=Training(factor_penalty=1e9))
    assert collect_predictions(spark, linear_model) != PHRASE_LABELS


def test_learns_interaction_between_rare_individually_neutral_words(spark):
    rng = random.Random(0)

    def make_text(phrase):
        return " ".join([*(f"c{word}" for word in rng.sample(range(200), 20)), phrase])

    # This synthetic insult makes 50% of all texts toxic, the same rate as for texts containing any
    # one phrase word. Each phrase word occurs in 2% of texts, and 200 other words are more frequent.
    expected = PHRASE_LABELS | {"": 0, "blighter": 1}
    phrases = [*PHRASE_LABELS] * 40 + ["", "blighter"] * 1920
    labels_df = make_df(spark, enumerate(map(expected.get, phrases)), LABEL_SCHEMA)
    fitted = fit_toxicity(make_df(spark, enumerate(map(make_text, phrases))), labels_df)
    flagged = fitted.scores(pa.array(map(make_text, expected))).to_numpy() >= 0.5
    assert dict(zip(expected, flagged)) == expected


def test_model_is_independent_of_partitioning(examples, model):
    refitted = fit_toxicity(
        *(df.repartition(5) for df in examples), SampleLimits(max_examples=400)
    )
    assert np.array_equal(refitted.machine.factors, model.machine.factors)


def test_fit_does_not_collect_examples_to_driver(spark, model):
    common_text = " ".join(f"w{i}" for i in range(1000))
    labels_df = spark.range(3000).selectExpr("id AS doc_id", "int(id % 2) AS toxic")
    # Every other text contains a synthetic insult.
    text = concat_ws(
        " ", lit(common_text), "doc_id", expr("if(toxic = 1, 'blighter', '')")
    )
    tracemalloc.start()
    try:
        fitted = fit_toxicity(
            labels_df.withColumn("text", text), labels_df, training=Training(steps=3)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    sample_bytes = 4 * 3000 * len(extract_term_sets(pa.array([common_text])).values)
    assert peak_bytes < sample_bytes / 4
    assert (
        fitted.vocabulary.find(extract_term_sets(pa.array(["blighter"])).values) >= 0
    ).all()


def iter_shuffle_schemas(plan):
    if plan.nodeName() == "Exchange":
        yield plan.schema().simpleString()
    for i in range(plan.children().size()):
        yield from iter_shuffle_schemas(plan.children().apply(i))


def test_fit_shuffles_term_ids_once(examples, configure, monkeypatch):
    dataframe_cls, schemas = type(examples[0]), []
    original_to_arrow = dataframe_cls.toArrow

    def spy_to_arrow(df):
        schemas.extend(iter_shuffle_schemas(df._jdf.queryExecution().executedPlan()))
        return original_to_arrow(df)

    configure("adaptive.enabled", False)
    monkeypatch.setattr(dataframe_cls, "toArrow", spy_to_arrow)
    fit_toxicity(*examples, training=Training(steps=0))
    assert sum("array" in schema or "string" in schema for schema in schemas) == 1


def test_fit_reads_each_corpus_text_once(spark):
    n_read = spark.sparkContext.accumulator(0)

    @udf("string")
    def read_text(doc_id):
        n_read.add(1)
        return f"text {doc_id}"

    labels_df = spark.range(20).selectExpr("id AS doc_id", "int(id % 2) AS toxic")
    fit_toxicity(
        labels_df.withColumn("text", read_text("doc_id")),
        labels_df,
        training=Training(steps=0),
    )
    assert n_read.value == 20


def test_term_counting_does_not_coalesce_corpus_partitions(spark, monkeypatch):
    original_map_pieces = toxicity.map_pieces
    partition_sizes = []

    def spy_map_pieces(df, *args):
        partition_sizes.extend(
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_map_pieces(df, *args)

    monkeypatch.setattr(toxicity, "map_pieces", spy_map_pieces)
    labels_df = spark.range(500, numPartitions=100).selectExpr(
        "id AS doc_id", "int(id % 2) AS toxic"
    )
    fit_toxicity(
        labels_df.withColumn("text", lit("a text")),
        labels_df,
        training=Training(steps=0),
    )
    assert partition_sizes == [5] * 100
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_fit_keeps_one_example_per_id_and_label_and_deduplicates_texts(spark):
    candidates_df = make_df(
        spark, enumerate(["one text", "another text", "a third text"])
    )
    min_hash_text, *others = (
        row.text for row in candidates_df.orderBy(xxhash64("text")).collect()
    )
    texts = [
        (1, others[0]),
        (1, min_hash_text),
        (1, others[1]),
        (2, min_hash_text),
        (3, None),
        (4, ""),
    ]
    texts += [(5, "repeated")] * 300 + [
        (6, "disputed"),
        (7, "unlabelled"),
        (None, "nameless"),
    ]
    labels = [
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 0),
        (5, 0),
        (5, 0),
        (6, 0),
        (6, 1),
        (7, None),
        (None, 1),
    ]
    unfitted = fit_toxicity(
        make_df(spark, texts),
        make_df(spark, labels, LABEL_SCHEMA),
        training=Training(steps=0),
    )
    # Before the first training step, the intercept is the smoothed log odds of the examples.
    toxic = [min_hash_text, "disputed"]
    clean = ["", "repeated", "disputed"]
    assert np.exp(unfitted.machine.intercept) == pytest.approx(
        (len(toxic) + 1) / (len(clean) + 2)
    )
    assert (
        unfitted.vocabulary.find(extract_term_sets(pa.array(["repeated"])).values) >= 0
    ).all()


def test_model_keeps_only_terms_with_nonzero_parameters(model):
    assert ((model.machine.weights != 0) | model.machine.factors.any(axis=1)).all()


def test_classifies_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        scored_df.where("held_out").groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rates[1] >= 0.8 and positive_rates[0] <= 0.01


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    documents_df = with_clashing_columns(
        make_df(spark, [*EDGE_CASE_ROWS, (99, f"Grubby {LONG_TEXT} ELVES!")])
    )
    scored = score_toxicity(
        documents_df.withColumn("score", lit("replaced")), model
    ).collect()
    assert [row.doc_id for row in scored if row.predicted] == [99]
    assert len(scored) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in scored
    )
    assert len({row.score for row in scored if not row.text}) == 1
    assert_clashing_columns_survive(scored)
    assert drop_toxic(documents_df, model).collect() == documents_df.collect()[:-1]


def test_flags_nothing_without_training_examples(spark):
    untrained = fit_toxicity(make_df(spark, []), make_df(spark, [], LABEL_SCHEMA))
    assert set(collect_predictions(spark, untrained).values()) == {0}
    assert score_toxicity(make_df(spark, []), untrained).collect() == []
