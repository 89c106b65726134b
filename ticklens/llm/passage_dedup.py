"""Remove passages that an earlier document has word for word.

Equal windows of words have the same smallest word triple, the anchor.  Each
document is cut into the stretches that share an anchor, and stretches are
dealt to shards by it, so all copies of a window meet in one shard.  A shard
indexes its distinct stretches in a compressed FM-index; backward search of
every window gives the interval of its copies, and with it the earliest
document that has it.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.llm.fm_index import FMIndex
from ticklens.llm.words import SPACES, covered, joined_words, mixed, ragged, split_words, text_slices, window_hashes, word_hashes

WINDOW = 13
ANCHOR = 3
SHARD_BYTES = 6 << 20
SEARCHES = 200_000


def cut_stretches(batches: Iterable[pa.RecordBatch], window: int, n_shards: int) -> Iterator[pa.RecordBatch]:
    """Per slice and shard one row with the compressed text of the stretches and where they stand."""
    compressor = zstandard.ZstdCompressor(level=3)
    for batch in text_slices(batches):
        words = joined_words(split_words(batch["text"]))
        data, hashes = words.data.tobytes(), word_hashes(words)
        n_windows = np.maximum(np.diff(words.first) - window + 1, 0)
        at = ragged(words.first[:-1], n_windows)
        if not len(at):
            continue
        anchors = window_hashes(hashes, ANCHOR)
        views = np.lib.stride_tricks.sliding_window_view(anchors, window - ANCHOR + 1)
        anchor = views.argmin(axis=1)[at] + at
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]) | np.isin(at, words.first[:-1]))
        sizes = np.diff(np.append(first, len(at))) + window - 1
        start, anchor = at[first], anchor[first]
        shard = (anchors[anchor] % np.uint64(n_shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        start, anchor, sizes, shard = start[order], anchor[order], sizes[order], shard[order]
        document = np.searchsorted(words.first, start, "right") - 1
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)[document]
        cuts = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1], [True]]))
        payloads = []
        for a, b in zip(cuts, cuts[1:]):
            spans = zip(words.start[start[a:b]].tolist(), words.end[start[a:b] + sizes[a:b] - 1].tolist())
            payloads.append(compressor.compress(pickle.dumps((
                b" ".join([data[i:j] for i, j in spans]), sizes[a:b].astype(np.uint8), (anchor - start)[a:b].astype(np.uint8),
                ids[a:b], (start - words.first[document])[a:b].astype(np.int32)))))
        yield pa.RecordBatch.from_arrays([pa.array(shard[cuts[:-1]].astype(np.int32)), pa.array(payloads, pa.binary())],
                                         ["shard", "stretches"])


def earliest_documents(words: np.ndarray, sizes: np.ndarray, earliest: np.ndarray, window: int) -> np.ndarray:
    """For every window of every distinct stretch, the smallest id of a document that has it."""
    text = np.unique(words, return_inverse=True)[1] + 1
    ends = np.cumsum(sizes)
    places = np.arange(len(text)) + np.repeat(np.arange(len(sizes)), sizes)
    spaced = np.zeros(len(text) + len(sizes), np.int64)
    spaced[places] = text
    index = FMIndex(spaced, window)
    owners = np.append(np.repeat(earliest, sizes + 1)[index.suffixes], np.iinfo(np.int64).max)
    n_windows = sizes - window + 1
    at = ragged(ends - sizes + np.arange(len(sizes)), n_windows)
    found = np.repeat(earliest, n_windows)
    for a in range(0, len(at), SEARCHES):
        active = np.arange(a, min(a + SEARCHES, len(at)))
        low, high = np.zeros(len(active), np.int64), np.full(len(active), len(spaced))
        for k in reversed(range(window)):
            low, high = index.extend(spaced[at[active] + k], low, high)
            # a single suffix left is the window's own
            shared = high - low > 1
            active, low, high = active[shared], low[shared], high[shared]
        if len(active):
            low, place = np.unique(low, return_inverse=True)
            stops = np.zeros(len(low), np.int64)
            stops[place] = high
            found[active] = np.minimum.reduceat(owners, np.column_stack([low, stops]).ravel())[::2][place]
    return found


def match_shard(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Ranges ``doc_id, start, stop`` of words that an earlier document has too."""
    parts = []
    for batch in batches:
        for row in batch["stretches"]:
            text, *places = pickle.loads(zstandard.decompress(row.as_py()))
            parts.append((word_hashes(split_words(pa.array([text.decode()]))), *places))
    if not parts:
        return
    words, sizes, offsets, ids, starts = (np.concatenate(c) for c in zip(*parts))
    del parts
    sizes = sizes.astype(np.int64)
    first = np.cumsum(sizes) - sizes
    anchors = window_hashes(words, ANCHOR)[first + offsets]
    # stretches whose anchor no other document has cannot repeat anything
    order = np.lexsort((ids, anchors))
    group = np.flatnonzero(np.concatenate([[True], np.diff(anchors[order]) != 0]))
    several = ids[order][group] < ids[order][np.append(group[1:], len(ids)) - 1]
    kept = order[np.repeat(several, np.diff(np.append(group, len(ids))))]
    if not len(kept):
        return
    first, sizes, ids, starts = first[kept], sizes[kept], ids[kept], starts[kept]
    own = ragged(first, sizes)
    at = np.arange(len(own), dtype=np.uint64) - np.repeat((np.cumsum(sizes) - sizes).astype(np.uint64), sizes)
    content = np.add.reduceat(mixed(words[own] ^ mixed(at + np.uint64(1))), np.cumsum(sizes) - sizes)
    classes, example, place = np.unique(content, return_index=True, return_inverse=True)
    earliest = np.full(len(classes), np.iinfo(np.int64).max)
    np.minimum.at(earliest, place, ids)
    found = earliest_documents(words[ragged(first[example], sizes[example])], sizes[example], earliest, window)
    n_windows = sizes[example] - window + 1
    base = np.cumsum(n_windows) - n_windows
    counts = n_windows[place]
    row = np.repeat(np.arange(len(place)), counts)
    repeated = found[ragged(base[place], counts)] < ids[row]
    step = ragged(np.zeros(len(place), np.int64), counts)
    opens = repeated & ((step == 0) | ~np.concatenate([[False], repeated[:-1]]))
    closes = repeated & ((step == counts[row] - 1) | ~np.concatenate([repeated[1:], [False]]))
    from_, to = np.flatnonzero(opens), np.flatnonzero(closes)
    yield pa.RecordBatch.from_arrays(
        [pa.array(ids[row[from_]]), pa.array(starts[row[from_]] + step[from_]), pa.array(starts[row[to]] + step[to] + window)],
        ["doc_id", "start", "stop"])


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, start, stop``: word ranges of at least ``window`` words that a document with a smaller id has too."""
    docs = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = size // SHARD_BYTES + 1
    stretches = docs.mapInArrow(partial(cut_stretches, window=window, n_shards=n_shards), "shard int, stretches binary")
    return stretches.repartitionById(n_shards, F.col("shard")).mapInArrow(partial(match_shard, window=window),
                                                                         "doc_id long, start long, stop long")


def keep_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words = joined_words(split_words(batch["text"]))
        n_words = np.diff(words.first)
        ranges = batch["ranges"]
        gone = np.zeros(len(words.start), bool)
        for i in np.flatnonzero(ranges.is_valid().to_numpy(zero_copy_only=False)).tolist():
            spans = ranges[i].values
            gone[words.first[i]:words.first[i + 1]] = covered(n_words[i], spans.field("start").to_numpy(), spans.field("stop").to_numpy())
        sizes = words.end - words.start + 1
        data = words.data[np.repeat(~gone, sizes)]
        cuts = np.concatenate([[0], np.cumsum(np.where(gone, 0, sizes))])[words.first]
        data = data.tobytes()
        kept = [data[a:max(a, b - 1)].decode() for a, b in zip(cuts.tolist(), cuts[1:].tolist())]
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n_words), pa.array(removed), pa.array(kept, pa.string())],
                                         ["doc_id", "n_words", "n_removed", "text"])


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document ``doc_id, n_words, n_removed, text``, the words left joined by single spaces.

    A word goes if it lies in ``window`` consecutive words that also stand in a
    document with a smaller doc_id; windows are judged on the input.  Null and
    empty texts have no words; rows that repeat a doc_id never match each other
    and lose the same words; documents without id are left whole.
    """
    ranges = repeated_passages(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    return docs.select("doc_id", "text").join(ranges, "doc_id", "left").mapInArrow(
        keep_words, "doc_id long, n_words long, n_removed long, text string")


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier ones have already, and a digest of what is left."""
    found = drop_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
