"""Queries that run each corpus operator on its full input table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fitmill.llm.decontamination import (
    find_leaks,
    is_contaminated,
    split_question_answer,
)
from fitmill.llm.documents import is_held_out, word_count, words
from fitmill.llm.language_id import fit_language_identifier, identify_languages
from fitmill.llm.line_dedup import remove_repeated_lines
from fitmill.llm.mixing import MixConfig, assign_copies, cyclic_weights
from fitmill.llm.near_dedup import find_duplicate_groups
from fitmill.llm.pseudonyms import pseudonymise
from fitmill.llm.substring_dedup import remove_repeated_passages
from fitmill.llm.tables import read_documents, read_table
from fitmill.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from fitmill.llm.url_filter import apply_url_rules
from fitmill.operators.frames import create_small_dataframe
from fitmill.workspace import stage_and_release

TRAINING_MIX = MixConfig(weights=cyclic_weights(3, 1, 2), rate=1.5, max_copies=2)

# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# Anyone can reverse pseudonyms generated with this key. Use a secret key for real data.
SAMPLE_PSEUDONYM_KEY = "fitmill sample data"


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out(col("doc_id")))
    return fit_toxicity(read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it was held out from training."""
    scored = score_toxicity(
        read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    held_out = is_held_out(col("doc_id")).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen line sequences of at least three lines or eight words."""
    cleaned = remove_repeated_lines(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "text", "n_lines_removed")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mix, including repeats."""
    size = word_count(col("text")).alias("size")
    document_sizes = stage_and_release(
        read_documents(spark, data_dir).select("doc_id", "source", size)
    )
    return assign_copies(document_sizes, TRAINING_MIX).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "rate",
        "copies",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching rule."""
    rules = create_small_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    verdicts = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    groups = find_duplicate_groups(read_documents(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_question_answer(read_table(spark, data_dir, "benchmark"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with details of the top-scoring match."""
    screened = find_leaks(
        read_documents(spark, data_dir), read_benchmark_items(spark, data_dir)
    )
    best_match = expr(
        "get(leaks, int(array_position(leaks.bm25, array_max(leaks.bm25))) - 1)"
    )
    summary_cols = (
        is_contaminated().alias("contaminated"),
        F.size("leaks").alias("n_items"),
    )
    return screened.withColumn("best", best_match).select(
        "doc_id", *summary_cols, "best.*"
    )


def pseudonymised_texts(
    spark: SparkSession, data_dir: str, key: str = SAMPLE_PSEUDONYM_KEY
) -> DataFrame:
    """Return each text with its PII pseudonymised, and the number of values replaced."""
    pseudonymised = pseudonymise(read_documents(spark, data_dir), key)
    return pseudonymised.select(
        "doc_id", "text", F.size("replaced_kinds").alias("n_replaced")
    )


def repeated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 20+ words; return word counts and a hash of each cleaned text."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir))
    n_removed = expr(
        "aggregate(removed_spans, 0L, (n, span) -> n + span.last - span.first + 1)"
    )
    return cleaned.withColumns(
        {"kept": words(col("text")), "n_removed": n_removed}
    ).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained without the holdout set."""
    documents = read_documents(spark, data_dir).withColumn(
        "held_out", is_held_out(col("doc_id"))
    )
    identifier = fit_language_identifier(documents.where("NOT held_out"))
    return identify_languages(documents, identifier).select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )
