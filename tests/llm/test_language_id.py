import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, expr

from fitmill.errors import TrainingDataError
from fitmill.llm.language_id import fit_language_identifier, identify_languages
from fitmill.llm.queries import document_languages
from fitmill.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_survive,
    make_df,
    with_clashing_columns,
)

# Syllables of each synthetic language.
SYLLABLES = {
    "soft": "la mi né lu ma",
    "hard": "kra tok grz pek ta",
    "unknown": "ж ои шу ква xy",
}
EXAMPLE_SCHEMA = "lang string, text string"


def make_sentence(lang, seed, n_words=30):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


TRAINING_ROWS = [
    (lang, make_sentence(lang, seed))
    for lang in ("soft", "hard")
    for seed in range(600)
]


@pytest.fixture(scope="module")
def identifier(spark):
    edge_cases = [(None, "kra la"), ("soft", None), ("hard", ""), ("digits", "123")]
    return fit_language_identifier(
        make_df(spark, TRAINING_ROWS + edge_cases, EXAMPLE_SCHEMA)
    )


def fit_reference_kneser_ney(texts):
    counts = Counter(
        f"   {text} "[i : i + 4] for text in texts for i in range(len(text) + 1)
    )
    for length in (4, 3, 2):
        counts.update([gram[1:] for gram in counts if len(gram) == length])

    def probability(gram):
        if not gram:
            return 2**-16
        next_counts = [n for other, n in counts.items() if other[:-1] == gram[:-1]]
        if not next_counts:
            return probability(gram[1:])
        return (
            max(counts[gram] - 0.75, 0)
            + 0.75 * len(next_counts) * probability(gram[1:])
        ) / sum(next_counts)

    return probability


def test_cross_entropy_matches_reference_kneser_ney(identifier):
    entropies, _ = identifier.cross_entropies(pa.array(["  LamiNÉ, 42 kraq tok!"]))
    padded = "   laminé kraq tok "
    for lang, [actual] in zip(identifier.models, entropies, strict=True):
        probability = fit_reference_kneser_ney(
            [text for label, text in TRAINING_ROWS if label == lang]
        )
        bits = [
            -math.log2(probability(padded[i : i + 4])) for i in range(len(padded) - 3)
        ]
        assert actual == pytest.approx(np.mean(bits))


def test_pruned_model_sums_to_one_and_size_limit_is_enforced(spark):
    examples_df = make_df(spark, TRAINING_ROWS[:20], EXAMPLE_SCHEMA)
    model = fit_language_identifier(examples_df, min_share=0.01).models["soft"]
    for context in (" la", "zzz"):
        packed = int.from_bytes(context.encode("utf-16-be")) << 16
        continuations = packed + np.arange(2**16, dtype=np.uint64)
        assert model.probabilities(continuations).sum() == pytest.approx(1)
    with pytest.raises(TrainingDataError, match="min_share"):
        fit_language_identifier(examples_df, max_grams=10)


def test_keeps_singleton_ngram_in_large_corpus(spark):
    texts = [make_sentence("soft", 0, 150_000), "quiz"]
    fitted = fit_language_identifier(
        make_df(spark, [("soft", text) for text in texts], EXAMPLE_SCHEMA)
    )
    [[actual]], _ = fitted.cross_entropies(pa.array(["quiz"]))
    probability = fit_reference_kneser_ney(texts)
    bits = [-math.log2(probability("   quiz "[i : i + 4])) for i in range(5)]
    assert actual == pytest.approx(np.mean(bits))


def test_sharded_model_matches_unsharded_scores(spark, identifier):
    sharded = fit_language_identifier(
        make_df(spark, TRAINING_ROWS, EXAMPLE_SCHEMA), grams_per_shard=120
    )
    assert sharded.n_shards > 2 and sharded.limits == pytest.approx(identifier.limits)
    texts = [(20, make_sentence(lang, 0.5)) for lang in SYLLABLES]
    documents_df = with_clashing_columns(make_df(spark, EDGE_CASE_ROWS + texts))
    actual, expected = (
        identify_languages(documents_df, model).orderBy("doc_id", "text").collect()
        for model in (sharded, identifier)
    )
    assert [row.asDict() for row in actual] == [
        pytest.approx(row.asDict()) for row in expected
    ]


def test_rejects_unknown_languages_with_few_false_rejections(spark, identifier):
    texts = [
        (lang, make_sentence(lang, -seed - 0.5))
        for lang in SYLLABLES
        for seed in range(300)
    ]
    rows = identify_languages(
        make_df(spark, texts, EXAMPLE_SCHEMA), identifier
    ).collect()
    known = [row for row in rows if row.lang != "unknown"]
    assert all(row.lang_pred == row.lang and row.score > 0.99 for row in known)
    assert 0 < np.mean([row.rejected for row in known]) < 0.08
    assert all(row.rejected for row in rows if row.lang == "unknown")


def test_edge_case_rows_are_undetermined_only_without_letters(spark, identifier):
    mostly_hard = f"{make_sentence('soft', 0, 5000)} {make_sentence('hard', 0, 50_000)}"
    documents_df = make_df(
        spark, [*EDGE_CASE_ROWS, (20, "12 + 3 😀"), (21, mostly_hard)]
    )
    rows = identify_languages(with_clashing_columns(documents_df), identifier).collect()
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (("soft", "hard") if has_letter else ("und",))
        assert 0.5 <= row.score <= 1 if has_letter else row.score == 0
    assert rows[-1].lang_pred == "hard"
    assert_clashing_columns_survive(rows)


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    ground_truth_df = read_table(spark, sample_dir, "documents")
    held_out_df = (
        document_languages(spark, sample_dir)
        .where("held_out")
        .join(ground_truth_df, "doc_id")
    )
    assert held_out_df.select(avg(expr("int(lang = lang_pred)"))).first()[0] >= 0.97
