"""Intermediate tables that several steps read, and filters that leave the columns of documents as they are."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.session import new_work_path

RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder below the checkpoint folder and read again."""
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Revised:
    """A table that is written anew from its last version, which is then removed."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark, self._name, self._made = spark, name, ""

    def write(self, df: DataFrame) -> DataFrame:
        path, last = new_work_path(self._spark, self._name), self._made
        df.write.parquet(path)
        self._made = path
        if last:
            folder = self._spark._jvm.org.apache.hadoop.fs.Path(last)
            folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)
        return self._spark.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Within this block Spark deletes the shuffle files of a query as soon as the query ends."""
    before = spark.conf.get(RELEASE)
    spark.conf.set(RELEASE, "true")
    try:
        yield
    finally:
        spark.conf.set(RELEASE, before)


def filtered(docs: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``keep`` leaves of ``docs``, with all columns of ``docs`` under their own names.

    ``keep`` sees ``doc_id`` and ``text`` by name and the others by number, so
    no column of the documents clashes with one that an operator adds.
    """
    plain = [c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)]
    return keep(docs.toDF(*plain)).select(plain).toDF(*docs.columns)


def row_key(doc_id: Column, text_sha256: Column) -> Column:
    """One string for an id, which may be null, and a text."""
    return F.concat(text_sha256, F.coalesce(doc_id.cast("string"), F.lit("")))


def one_row_each(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """One of the ``rows`` for every ``row_key`` in ``kept``.

    Tasks drop their own repeats before the shuffle, so a row ingested any
    number of times makes no large group.
    """
    return rows.dropDuplicates(["row_key"]).join(kept, "row_key", "left_semi")
