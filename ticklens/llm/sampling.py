"""Which documents a model may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(folds: int, fold: int = 2) -> Column:
    """Whether a document is kept for evaluation: crc32 of its id as text, modulo ``folds``; false without id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def first_by_hash(rows: DataFrame, n: int) -> DataFrame:
    """At most ``n`` rows, the same ones at every run, in no order that the ids have."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
