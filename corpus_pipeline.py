"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables, and
processes the previous stage's output. Every stage except the last preserves its input columns.
Each operator documents how it handles null, empty and very long texts, duplicate rows and empty
tables. Extra columns pass through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from fitmill.llm.decontamination import drop_contaminated
from fitmill.llm.documents import WORD_PATTERN, temp_column_name, word_count
from fitmill.llm.line_dedup import remove_repeated_lines
from fitmill.llm.mixing import assign_copies, explode_copies
from fitmill.llm.near_dedup import drop_near_duplicates
from fitmill.llm.queries import TRAINING_MIX, read_benchmark_items, train_toxicity_model
from fitmill.llm.tables import read_documents
from fitmill.llm.toxicity import drop_toxic
from fitmill.workspace import stage_result_and_cleanup


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model and drop the documents it flags. Null texts are scored as empty."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line sequences and update `n_chars`.

    Documents left with no words are dropped, unless they had none to begin with.
    """
    removed_count_col = temp_column_name()
    is_edited = col(removed_count_col) > 0
    return (
        remove_repeated_lines(docs, count_as=removed_count_col)
        .where(~is_edited | col("text").rlike(WORD_PATTERN))
        .withColumn(
            "n_chars", when(is_edited, length("text")).otherwise(col("n_chars"))
        )
        .drop(removed_count_col)
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_benchmark_items(spark, sf_dir))


def training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of each document, excluding texts without words."""
    sized_df = docs.withColumn("size", word_count(col("text")))
    return explode_copies(assign_copies(sized_df, TRAINING_MIX))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("mixing", training_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, writing each result to the shared directory as Parquet.

    After each write, the previous result and the stage's intermediate tables are deleted, so the
    shared directory never holds more than two versions of the corpus.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_documents(spark, sf_dir)
        _, apply_stage = STAGES[n_stages - 1]
        return stage_result_and_cleanup(
            lambda: apply_stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
