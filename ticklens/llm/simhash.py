"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint is cut into three segments.  If two fingerprints differ in at
most four bits, one segment differs in at most one, so each fingerprint is
filed under its segments and looked up under every segment value one bit away.
Whole fingerprints are compared before two documents are linked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.llm.components import connected_components
from ticklens.llm.tables import filtered, one_row_each, row_key, written
from ticklens.llm.words import SPACES, joined_words, ragged, split_words, text_slices, whole_groups

SHINGLE = 4
MAX_BITS = 4
SEED = 42
#: First bit and width of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
SMALL_GROUP = 8


def fingerprints(texts: pa.Array, shingle: int = SHINGLE) -> np.ndarray:
    """The 64-bit SimHash of every text; zero for texts without words."""
    words = joined_words(split_words(texts, SPACES, lower=True))
    n_words = np.diff(words.first)
    n_shingles = np.where(n_words, np.maximum(n_words - shingle + 1, 1), 0)
    at = ragged(words.first[:-1], n_shingles)
    last = at + np.repeat(np.minimum(n_words, shingle), n_shingles) - 1
    data = words.data.tobytes()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, [data[a:b] for a, b in zip(words.start[at].tolist(), words.end[last].tolist())],
                             repeat(SEED)), np.uint64, len(at))
    out = np.zeros((len(texts), 8), np.uint8)
    some = np.flatnonzero(n_shingles)
    if len(some):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        firsts = (np.cumsum(n_shingles) - n_shingles)[some]
        ones = np.add.reduceat(bits, firsts, axis=0, dtype=np.int32)
        out[some] = np.packbits(2 * ones > n_shingles[some][:, None], axis=1)
    return out.view(">u8").ravel().astype(np.uint64)


def fingerprint_batches(batches: Iterable[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        bits = pa.array(fingerprints(batch["text"], shingle).view(np.int64))
        yield batch.drop_columns(["text"]).append_column("bits", bits)


def file_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``key, bits, own``: each fingerprint under its own segments and under those one bit away.

    Of two segments that differ in one bit, one has a 0 there, so it is enough
    to look under the values with one more 1.
    """
    for batch in batches:
        bits = batch["bits"].to_numpy().view(np.uint64)
        for k, (low, width) in enumerate(SEGMENTS):
            segment = (bits >> np.uint64(low)) & np.uint64((1 << width) - 1)
            flips = np.concatenate([[0], np.uint64(1) << np.arange(width, dtype=np.uint64)]).astype(np.uint64)
            values = segment[:, None] | flips
            used = values != segment[:, None]
            used[:, 0] = True
            row, flip = np.nonzero(used)
            keys = values[row, flip] | np.uint64(k << 32)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(bits[row].view(np.int64)),
                                              pa.array(flip == 0)], ["key", "bits", "own"])


def spanning_links(bits: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected in one group, at most one per fingerprint."""
    left = np.unique(bits)
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count(left ^ one) <= max_bits
            if near.any():
                yield np.full(near.sum(), one), left[near]
                reached.extend(left[near])
                left = left[~near]


def compare_groups(batches: Iterable[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints filed under one key that differ in at most ``max_bits`` bits."""
    for keys, bits, own in whole_groups(batches):
        bits = bits.view(np.uint64)
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, int)
        if not len(first):
            continue
        sizes = np.diff(np.append(first, len(keys)))
        useful = (sizes > 1) & np.logical_or.reduceat(own, first)
        links = [pair for a, n in zip(first[useful & (sizes > SMALL_GROUP)], sizes[useful & (sizes > SMALL_GROUP)])
                 for pair in spanning_links(bits[a:a + n], max_bits)]
        small = useful & (sizes <= SMALL_GROUP)
        for gap in range(1, SMALL_GROUP):
            longer = small & (sizes > gap)
            at = ragged(first[longer], sizes[longer] - gap)
            near = at[np.bitwise_count(bits[at] ^ bits[at + gap]) <= max_bits]
            links.append((bits[near], bits[near + gap]))
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*links))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def linked_fingerprints(docs: DataFrame, shingle: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """``docs`` with ``bits``, the fingerprint, in place of ``text``; and the ``component`` of all ``bits`` linked to others."""
    if not 0 <= max_bits < 2 * len(SEGMENTS):
        raise ValueError("max_bits must be from 0 to 5")
    schema = docs.drop("text").withColumn("bits", F.lit(0).cast("long")).schema
    marked = written(docs.mapInArrow(partial(fingerprint_batches, shingle=shingle), schema), "fingerprints")
    filed = marked.select("bits").distinct().mapInArrow(file_segments, "key long, bits long, own boolean")
    links = filed.repartition("key").sortWithinPartitions("key").mapInArrow(
        partial(compare_groups, max_bits=max_bits), "a long, b long")
    return marked, connected_components(links).withColumnRenamed("node", "bits")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document ``doc_id, fingerprint, component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    (up to 5) bits; ``component_id`` is the smallest doc_id reachable.  Null and
    empty texts have fingerprint zero and are linked like any other.
    """
    marked, linked = linked_fingerprints(docs.select("doc_id", "text"), shingle, max_bits)
    named = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")).join(linked, "bits", "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(named.join(least, "component").select("bits", "component_id"), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of every group of near-duplicates, with its own columns.

    It is a row with the smallest doc_id of the group; one without id stays only
    if no row of the group has one.  Rows that share a doc_id but not the text
    are judged apart.
    """
    def keep(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("row_key", row_key(F.col("doc_id"), F.sha2(F.coalesce("text", F.lit("")), 256)))
        marked, linked = linked_fingerprints(rows.select("doc_id", "text", "row_key"), shingle, max_bits)
        first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")
        kept = marked.groupBy("bits").agg(first).join(linked, "bits", "left").groupBy(
            F.coalesce("component", "bits")).agg(F.min("first").alias("first")).select("first.row_key")
        return one_row_each(rows, kept)

    return filtered(docs, keep)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
