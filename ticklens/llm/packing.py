"""Pack tokenised documents into fixed-length training sequences.

Tasks first pack their own pieces by best fit (longest first).  Sequences that
are nearly full are final; the others are merged round by round, each taken as
one item of a new best-fit packing over fewer, larger groups.  Groups have a
fixed size, so no task ever needs all of them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.llm.tables import written
from ticklens.llm.tokens import word_encoder
from ticklens.llm.words import ragged, text_slices

LENGTH = 2048
GROUP = 200_000
ROUNDS = 6

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
_PIECES_ARROW = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                           ("ids_crc32", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
MERGES = "sequence_id long, used long, members array<long>, bases array<long>"


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin and offset of every item, and the fill of every bin.

    Bins of equal free space form one stack; a bit set of the free spaces in
    use finds the tightest one that still fits.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    used: list[int] = []
    spaces = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = spaces >> n
        if fitting:
            free = n + (fitting & -fitting).bit_length() - 1
            b = stacks[free].pop()
            if not stacks[free]:
                spaces ^= 1 << free
        else:
            free, b = capacity, len(used)
            used.append(0)
        bins[i], offsets[i] = b, used[b]
        used[b] += n
        if free > n:
            stacks[free - n].append(b)
            spaces |= 1 << (free - n)
    return bins, offsets, np.array(used, np.int64)


def _first_number(level: int) -> int:
    """The first sequence number of this task, apart from those of other tasks and levels."""
    return (level << 59) + (TaskContext.get().partitionId() << 32)


def pack_pieces(batches: Iterable[pa.RecordBatch], tokenizer: str, length: int, group: int) -> Iterator[pa.RecordBatch]:
    """Tokenise documents, cut the long ones, and pack each ``group`` of pieces."""
    encoder, waiting, n_waiting, number = word_encoder(tokenizer), [], 0, _first_number(0)

    def packed() -> pa.RecordBatch:
        nonlocal number
        doc_ids, *columns = zip(*waiting)
        columns = [np.concatenate(c) for c in columns]
        bins, offsets, used = best_fit(columns[2], length)
        number += len(used)
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays(doc_ids), *map(pa.array, (*columns, bins + number - len(used), offsets))], schema=_PIECES_ARROW)

    for batch in text_slices(batches):
        ids, first = encoder.encode(batch["text"])
        ids = np.insert(ids, first[1:], 0).astype("<u4")
        first = first + np.arange(len(first))
        counts = np.diff(first)
        n_pieces = -(-counts // length)
        piece = ragged(np.zeros(len(counts), np.int64), n_pieces)
        start = piece * length
        sizes = np.minimum(np.repeat(counts, n_pieces) - start, length)
        at = np.repeat(first[:-1], n_pieces) + start
        raw = memoryview(ids).cast("B")
        crc = np.array([zlib.crc32(raw[4 * a:4 * (a + n)]) for a, n in zip(at.tolist(), sizes.tolist())], np.int64)
        # taken in Arrow: numpy would turn ids into floats as soon as one is null
        doc_ids = batch["doc_id"].cast(pa.int64()).take(pa.array(np.repeat(np.arange(len(counts)), n_pieces)))
        waiting.append((doc_ids, piece.astype(np.int32), start, sizes, crc))
        n_waiting += len(piece)
        if n_waiting >= group:
            yield packed()
            waiting, n_waiting = [], 0
    if waiting:
        yield packed()


def merge_sequences(frames: Iterable[pd.DataFrame], level: int, length: int, group: int) -> Iterator[pd.DataFrame]:
    """Pack underfull sequences, each as one item, into new ones that list the members and where they begin."""
    number, waiting, n_waiting = _first_number(level), [], 0

    def merged() -> pd.DataFrame:
        nonlocal number
        items = pd.concat(waiting, ignore_index=True)
        bins, offsets, used = best_fit(items["used"].to_numpy(), length)
        order = np.argsort(bins, kind="stable")
        counts = np.array([len(m) for m in items["members"]])[order]
        members = np.concatenate(items["members"].to_numpy()[order])
        bases = np.concatenate(items["bases"].to_numpy()[order]) + np.repeat(offsets[order], counts)
        cuts = np.cumsum(np.bincount(np.repeat(bins[order], counts), minlength=len(used)))[:-1]
        number += len(used)
        return pd.DataFrame({"sequence_id": np.arange(number - len(used), number), "used": used,
                             "members": np.split(members, cuts), "bases": np.split(bases, cuts)})

    for frame in frames:
        waiting.append(frame)
        n_waiting += len(frame)
        if n_waiting >= group:
            yield merged()
            waiting, n_waiting = [], 0
    if n_waiting:
        yield merged()


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, group: int = GROUP,
                   slack: int = 8, rounds: int = ROUNDS) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``length`` tokens.

    A document is its token ids and a closing 0; a null or empty text is the 0
    alone.  Only documents longer than a sequence are cut.  Returns per piece
    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``; rows that
    repeat a doc_id are packed as documents of their own.  Sequences with more
    than ``slack`` free tokens are merged in up to ``rounds`` rounds, until a
    round saves less than one in a thousand of them.
    """
    pieces = written(docs.select("doc_id", "text").mapInArrow(
        partial(pack_pieces, tokenizer=tokenizer, length=length, group=group), PIECES), "pieces")
    fills = pieces.groupBy("sequence_id").agg(F.sum("length").alias("used"))
    open_ = written(fills.where(F.col("used") < length - slack).select(
        "sequence_id", "used", F.array("sequence_id").alias("members"), F.array(F.lit(0).cast("long")).alias("bases")), "open")
    n_open, closed = open_.count(), []
    for level in range(1, rounds + 1):
        if n_open < 2:
            break
        tasks = max(1, n_open // group)
        merged = written(open_.repartition(tasks, F.xxhash64("sequence_id", F.lit(level))).mapInPandas(
            partial(merge_sequences, level=level, length=length, group=group), MERGES), "merged")
        closed.append(merged.where(F.col("used") >= length - slack))
        open_ = merged.where(F.col("used") < length - slack)
        n_all, n_before = merged.count(), n_open
        n_open = open_.count()
        if tasks == 1 or n_all > 0.999 * n_before:
            break
    for part in closed:
        open_ = open_.unionByName(part)
    places = open_.select(F.col("sequence_id").alias("merged_id"), F.explode(F.arrays_zip("members", "bases")).alias("m")) \
        .select("merged_id", F.col("m.members").alias("sequence_id"), F.col("m.bases").alias("base"))
    return pieces.join(places, "sequence_id", "left").select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        F.coalesce("merged_id", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("base", F.lit(0))).alias("offset"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
