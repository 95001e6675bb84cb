"""Corpus table schemas and readers. Table `t` is stored at `<data_dir>/t.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from fitmill.operators.frames import repartition_small_input
from fitmill.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
}

_MIN_DOCUMENTS_PER_TASK = 1000


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning across cores if the input is a single small file."""
    documents = read_table(spark, data_dir, "documents")
    return repartition_small_input(documents, min_rows_per_task=_MIN_DOCUMENTS_PER_TASK)
