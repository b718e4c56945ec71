"""Table and file writers used by the jobs.

Every writer replaces or extends output idempotently, so a job stopped
half-way can simply be run again: Spark commits a write only when all its
tasks succeed, and the helpers below never append a key twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_if_exists(spark: SparkSession, path: str, base: str | None = None) -> DataFrame | None:
    """The stored rows, or None if nothing was stored at ``path`` yet or only an empty partitioned table.

    ``path`` may name some partitions of the table at ``base``; only their folders are then listed.
    """
    try:
        return spark.read.option("basePath", base or path).parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Read a table back with the schema it was written with, which an empty one doesn't hold."""
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the new version of a Parquet table and return the stored rows.

    Partitions that ``df`` no longer has go too, whatever the session's overwrite mode.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return _stored(df, path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> DataFrame:
    """Overwrite only the partitions present in ``df``; other partitions stay as they are."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    return _stored(df, path)


def without_stored(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """The rows of ``df`` whose keys the table at ``path`` does not hold yet."""
    existing = read_if_exists(df.sparkSession, path)
    return df if existing is None else df.join(existing.select(*keys).distinct(), list(keys), "left_anti")


def append_missing(df: DataFrame, path: str, keys: Sequence[str],
                   partition_by: Sequence[str] = ()) -> DataFrame:
    """Append the rows of ``df`` whose keys the table at ``path`` does not hold yet.

    A rerun after a stop therefore adds what is missing and duplicates nothing.
    """
    writer = without_stored(df, path, keys).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return _stored(df, path)


def write_text_document(df: DataFrame, column: str, path: str) -> None:
    """Write one text column as a document folder, replacing the previous one.

    Spark ends every written row with a line feed, so one trailing line feed
    of the value is dropped first and the file holds the value unchanged.
    """
    (df.select(F.regexp_replace(F.col(column), r"\n\z", "").alias("value"))
     .coalesce(1).write.mode("overwrite").text(path))
