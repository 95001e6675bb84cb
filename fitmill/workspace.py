"""Durable storage for intermediate results, so that executor loss never causes data loss.

Everything is stored under the shared folder configured in `spark.checkpoint.dir`.
"""

import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from fitmill import storage
from fitmill.errors import SetupError

log = logging.getLogger(__name__)

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"

# Folders staged by this thread within its innermost `stage_result_and_cleanup` call.
_WORKING_FOLDERS: ContextVar[list[str]] = ContextVar("working_folders")


def _make_unique_path(parent: str, purpose: str) -> str:
    return f"{parent.rstrip('/')}/fitmill-{purpose}-{uuid.uuid4().hex}"


@cache
def _get_local_shared_folder(spark: SparkSession) -> str:
    folder = _make_unique_path(f"file:{tempfile.gettempdir()}", "shared")
    storage.make_session_folder(spark, folder)
    return folder


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder that is accessible to all executors.

    It may be left unset only in local mode, which falls back to a temporary folder that is deleted
    when the application ends.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise SetupError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_shared_folder(spark)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a subfolder of the shared folder that is deleted when the application ends."""
    folder = _make_unique_path(get_shared_folder(spark), purpose)
    storage.make_session_folder(spark, folder)
    return folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared folder."""
    folder = (
        output_dir.rstrip("/")
        if output_dir
        else _make_unique_path(get_shared_folder(spark), "output")
    )
    log.info("writing to %s", folder)
    return folder


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer with dictionary encoding for strings only; on numerics it doubles write time."""
    option_key = "parquet.enable.dictionary"
    column_options = {
        f"{option_key}#{name}": True for name, dtype in df.dtypes if dtype == "string"
    }
    return (
        df.write.format("parquet").option(option_key, False).options(**column_options)
    )


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` to Parquet and read it back, so later steps benefit from column pruning."""
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "stage")
    _WORKING_FOLDERS.get([]).append(folder)
    path = f"{folder}/rows"
    parquet_writer(df).save(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_and_release(df: DataFrame) -> DataFrame:
    """Like `stage`, but also have Spark delete the query's shuffle files after the write.

    By default they remain until a later garbage collection, so a multi-step job would need disk
    space for all its steps at once. The config applies to the whole session during the write: a
    query finishing on another thread also loses its shuffle files, and recomputes them if reused.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return stage(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def stage_result_and_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Call `stage_and_release` on the result of `build`, then delete the tables `build` staged.

    Only the result may depend on those tables. Tables staged earlier or by other threads are kept.
    Calls can be nested: an inner result is an intermediate table of the outer call.
    """
    staged_folders = []
    token = _WORKING_FOLDERS.set(staged_folders)
    try:
        df = build()
    finally:
        _WORKING_FOLDERS.reset(token)
    result_df = stage_and_release(df)
    for folder in staged_folders:
        storage.remove_session_folder(df.sparkSession, folder)
    return result_df


@contextmanager
def task_per_file(staged_df: DataFrame) -> Iterator[None]:
    """Temporarily configure Spark to read a staged table with roughly one task per file.

    By default Spark packs small files into one partition, so an aggregating task holds the groups
    from all of them. The config applies to the whole session until the context exits.
    """
    conf = staged_df.sparkSession.conf
    previous_value = conf.get(_MIN_PARTITION_NUM_KEY, None)
    conf.set(_MIN_PARTITION_NUM_KEY, max(len(staged_df.inputFiles()), 1))
    try:
        yield
    finally:
        if previous_value is None:
            conf.unset(_MIN_PARTITION_NUM_KEY)
        else:
            conf.set(_MIN_PARTITION_NUM_KEY, previous_value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for repeated reads within the context. Lost partitions are recomputed."""
    level = df.storageLevel
    if level.useMemory or level.useDisk:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in parallel threads to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
