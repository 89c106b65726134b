"""Audit how document filters act on each other, in every order they could run.

Four filters judge a document alone.  The fifth asks whether an earlier document
has the same text, which radix tries answer: texts that begin alike go to one
task, which inserts them whole into a compressed trie.  The end of a text holds
the smallest id that has it, so a document with a larger id is a copy.

What is left of a document is the short list of filters it fails.  Counts of
these lists give the effect of each filter in all orders, without another look
at the texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.llm.tables import written
from ticklens.llm.words import text_slices

FILTERS = "ABCDE"
#: A prefix with more bytes of different texts than this is extended, so a trie has no more than about this.
TRIE_BYTES = 32 << 20
FIRST_PREFIX = 8
_ROWS = "prefix string, text string, doc_id long, part string, fails string, n long"


def failed_alone(text: Column) -> Column:
    """The letters of the filters that a text fails by itself.

    A: under 100 words; B: under 80 % of the words differ; C: over 10 % of the
    characters are capitals A to Z; D: it has one of ``#$%&*|``.
    """
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    n_words, n_distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    checks = {"A": n_words < 100, "B": 100 * n_distinct < 80 * n_words, "C": 100 * capitals > 10 * F.length(text),
              "D": text.rlike("[#$%&*|]")}
    return F.concat(*[F.when(failed, letter).otherwise("") for letter, failed in checks.items()])


def with_prefixes(rows: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Add ``prefix``, the beginning of each text, long enough that few texts share it.

    Prefixes grow only where different texts of more than ``trie_bytes`` begin
    alike; there are at most as many of these as that goes into the corpus, so
    they can be broadcast.  Copies count once: no prefix could part them.
    """
    size = FIRST_PREFIX
    rows = rows.withColumn("prefix", F.substring("text", 1, size))
    while True:
        texts = rows.select("prefix", F.xxhash64("text").alias("mark"), F.octet_length("text").cast("long").alias("size")).distinct()
        crowded = written(texts.groupBy("prefix").agg(F.sum("size").alias("size"), F.count("mark").alias("texts")).where(
            (F.col("size") > trie_bytes) & (F.col("texts") > 1)).select("prefix", F.lit(True).alias("crowded")), "crowded-prefixes")
        if crowded.isEmpty():
            return rows
        size *= 4
        rows = rows.join(F.broadcast(crowded), "prefix", "left").withColumn(
            "prefix", F.when(F.col("crowded"), F.substring("text", 1, size)).otherwise(F.col("prefix"))).drop("crowded")


class Node:
    """An edge of a compressed trie with the texts that go on from its end."""

    __slots__ = ("label", "after", "least")

    def __init__(self, label: str):
        self.label, self.after, self.least = label, {}, None


def insert(root: Node, text: str, doc_id: int) -> Node:
    """Put a whole text into the trie; its end remembers the smallest id."""
    node, at = root, 0
    while at < len(text):
        edge = node.after.get(text[at])
        if edge is None:
            edge = node.after[text[at]] = Node(text[at:])
        elif not text.startswith(edge.label, at):
            same, differs = 1, len(edge.label)
            while differs - same > 1:  # the longest common part, by halving
                middle = (same + differs) // 2
                same, differs = (middle, differs) if text.startswith(edge.label[:middle], at) else (same, middle)
            upper = node.after[text[at]] = Node(edge.label[:same])
            edge.label = edge.label[same:]
            upper.after[edge.label[0]] = edge
            edge = upper
        node, at = edge, at + len(edge.label)
    node.least = doc_id if node.least is None else min(node.least, doc_id)
    return node


def marked_copies(rows: list[dict]) -> list[dict]:
    """Mark with an E the rows whose text has a smaller id among these; they and rows without id lose their text.

    Rows that are alike in all columns become one with their number.
    """
    root, out = Node(""), {}
    ends = [None if r["text"] is None or r["doc_id"] is None else insert(root, r["text"], r["doc_id"]) for r in rows]
    for row, end in zip(rows, ends):
        first = end is not None and row["doc_id"] == end.least
        fails = row["fails"] if end is None or first else row["fails"] + "E"
        key = (end if first else None, row["doc_id"], row["part"], fails)
        if key in out:
            out[key]["n"] += row["n"]
        else:
            # a settled row meets no other text, so it may go anywhere
            out[key] = row | {"fails": fails} | ({} if first else {"text": None, "prefix": str(row["doc_id"])})
    return list(out.values())


def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle copies within each slice, so that a text with many copies travels once per slice."""
    for batch in text_slices(batches):
        yield pa.RecordBatch.from_pylist(marked_copies(batch.to_pylist()), batch.schema)


def settle_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same over rows sorted by prefix, with all rows of a prefix in one trie."""
    held: list[dict] = []
    for batch in text_slices(batches):
        rows = batch.to_pylist()
        if held and held[-1]["prefix"] != rows[-1]["prefix"]:
            cut = next(i for i in range(len(rows), -1, -1) if not i or rows[i - 1]["prefix"] != rows[-1]["prefix"])
            yield pa.RecordBatch.from_pylist(marked_copies(held + rows[:cut]), batch.schema)
            held, rows = [], rows[cut:]
        held += rows
    if held:
        yield pa.RecordBatch.from_pylist(marked_copies(held), batch.schema)


def failed_filters(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """``doc_id, part, fails, n``: the filters that each document fails, as letters in order; ``n`` counts equal rows.

    Filter E is failed by a text that a smaller doc_id has too.  Null texts are
    empty ones.  Documents without id are no copies and have none.
    """
    text = F.coalesce("text", F.lit(""))
    rows = with_prefixes(docs.select(text.alias("text"), "doc_id", F.coalesce("lang", F.lit("")).alias("part")), trie_bytes)
    rows = rows.select("prefix", "text", F.col("doc_id").cast("long").alias("doc_id"), "part", failed_alone(F.col("text")).alias("fails"),
                       F.lit(1).cast("long").alias("n"))
    dealt = rows.mapInArrow(settle, _ROWS).repartition("prefix").sortWithinPartitions("prefix")
    return dealt.mapInArrow(settle_prefixes, _ROWS).select("doc_id", "part", "fails", "n")


def audit_filters(docs: DataFrame, labels: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """The effect of every filter at every step of all 120 orders, for each language of ``docs``.

    ``labels`` has ``quality`` and ``toxic`` per doc_id; documents without label
    count as neither, repeated labels as the highest.  An empty corpus has no
    parts and gives no rows.
    """
    marks = labels.groupBy("doc_id").agg(*[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(c) for c in ("quality", "toxic")])
    counts = written(failed_filters(docs, trie_bytes).join(marks, "doc_id", "left").groupBy("part", "fails", "quality", "toxic").agg(
        F.sum("n").alias("n")), "failed-filters")
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    steps = counts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    own = F.col("filter_order").substr(F.col("step"), F.lit(1))
    before = F.col("filter_order").substr(F.lit(1), F.col("step") - 1)
    gone_before = F.call_function("translate", "fails", before, F.lit("")) != F.col("fails")
    failing = F.contains("fails", own)
    removed = failing & ~gone_before

    def total(which: Column) -> Column:
        return F.sum(F.when(which, F.col("n")).otherwise(0))

    audit = steps.groupBy("part", "filter_order", "step").agg(
        total(~failing & ~gone_before).alias("kept"), total(removed).alias("removed"), total(failing & gone_before).alias("redundant"),
        total(F.col("fails") == own).alias("unique_fails"), total(removed & F.col("quality")).alias("good_lost"),
        total(removed & F.col("toxic")).alias("toxic_lost"))
    shares = audit.groupBy("part", own.alias("filter")).agg(F.sum("removed").alias("shapley"))
    return audit.withColumn("filter", own).join(shares, ["part", "filter"]).drop("filter")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Audit five common filters over the table ``documents``."""
    return audit_filters(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
