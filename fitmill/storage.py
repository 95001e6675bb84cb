"""Helpers for any Hadoop-compatible file system (HDFS, object stores, local disk)."""

from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isDirectory(path)


def is_empty_folder(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isDirectory(path) and not file_system.listStatus(path)


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def read_parquet_counts(spark: SparkSession, location: str) -> tuple[int, int]:
    """Read the row group count and row count from a Parquet file's footer."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    _, path = _resolve_hadoop_path(spark, location)
    with closing(
        parquet.ParquetFileReader.open(spark._jsc.hadoopConfiguration(), path)
    ) as reader:
        return reader.getRowGroups().size(), reader.getRecordCount()


def list_folders_containing(
    spark: SparkSession, parent: str, file_name: str
) -> list[str]:
    """Return the names of the immediate subdirectories of `parent` that contain `file_name`."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{parent}/*/{file_name}")
    return [
        status.getPath().getParent().getName()
        for status in file_system.globStatus(pattern)
    ]


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


def make_session_folder(spark: SparkSession, location: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if file_system.exists(path):
        raise FileExistsError(location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)


def remove_session_folder(spark: SparkSession, location: str) -> None:
    """Immediately delete a directory created by `make_session_folder`. No-op for other paths."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if file_system.cancelDeleteOnExit(path):
        file_system.delete(path, True)
