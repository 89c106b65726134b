"""Find and remove training documents that quote benchmark items word for word.

Each slice of the corpus gets a suffix array of its word sequences, and every
suffix of the benchmark is looked up in it by binary search.  Words that no
benchmark item has cannot be part of a match, so only suffixes that begin with
benchmark words are sorted; this leaves out no match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklens.llm.tables import filtered, written
from ticklens.llm.words import PUNCTUATION, covered, ragged, split_words, text_slices, word_hashes

WINDOW = 10
BLOCK_WORDS = 1_000_000
MATCH = "benchmark_match"
MATCH_TYPE = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
    T.StructField("item_ids", T.ArrayType(T.StringType())), T.StructField("longest_match", T.LongType()),
    T.StructField("hit_from", T.ArrayType(T.LongType())), T.StructField("hit_to", T.ArrayType(T.LongType())),
])
_ARROW_TYPE = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("item_ids", pa.list_(pa.string())), ("longest_match", pa.int64()),
    ("hit_from", pa.list_(pa.int64())), ("hit_to", pa.list_(pa.int64())),
])


class Suffixes(NamedTuple):
    """The different beginnings of the benchmark suffixes of one block, as sortable keys.

    However many items share a passage, it is looked up once.
    """

    vocabulary: np.ndarray  # sorted word hashes; a word's number is its place here + 1
    low: np.ndarray  # first words of each window, big-endian
    high: np.ndarray  # the same, filled up to the largest key with that prefix
    length: np.ndarray
    next: np.ndarray  # sorted pairs of windows that follow each other one word apart: first * number of windows + second
    items: np.ndarray  # the items that have each window, one window after the other
    first: np.ndarray  # where the items of each window begin, and their end
    names: list[str | None]


def benchmark_blocks(benchmark: DataFrame, window: int, block_words: int) -> Iterator[Suffixes]:
    """The benchmark in blocks of about ``block_words`` words, so that neither driver nor tasks hold all of a large one."""
    names, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        names.append(None if row.item_id is None else str(row.item_id))
        texts.append(row.text)
        size += len(row.text) // 4
        if size >= block_words:
            yield suffixes(names, texts, window)
            names, texts, size = [], [], 0
    if names:
        yield suffixes(names, texts, window)


def suffixes(names: list[str], texts: list[str], window: int) -> Suffixes:
    words = split_words(pa.array(texts, pa.string()), PUNCTUATION, lower=True)
    vocabulary, numbers = np.unique(word_hashes(words), return_inverse=True)
    counts = np.diff(words.first)
    length = np.minimum(counts, window)
    n_windows = np.where(counts, counts - length + 1, 0)
    item = np.repeat(np.arange(len(names)), n_windows)
    position = ragged(words.first[:-1], n_windows)
    length = length[item]
    places = np.arange(window)
    inside = places < length[:, None]
    numbers = np.concatenate([numbers + 1, np.zeros(window, numbers.dtype)])
    rows = np.where(inside, numbers[position[:, None] + places], 0)
    low, some, window_of = np.unique(keys(rows), return_index=True, return_inverse=True)
    n = len(low)
    follows = (np.diff(position) == 1) & (np.diff(item) == 0)
    pairs = np.unique(window_of[:-1][follows] * n + window_of[1:][follows])
    owners = np.unique(window_of * max(len(names), 1) + item)
    return Suffixes(vocabulary, low, keys(np.where(inside, rows, 2**32 - 1)[some]), length[some], pairs, owners % max(len(names), 1),
                    np.searchsorted(owners, np.arange(n + 1) * max(len(names), 1)), names)


def keys(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").ravel()


def find(texts: pa.Array, tests: Suffixes, window: int) -> tuple[np.ndarray, ...]:
    """Word offsets of the documents; and for every match its document, first word, window and longest run.

    A place of a document matches one window of each length at most, so matches grow with the documents alone.
    """
    words = split_words(texts, PUNCTUATION, lower=True)
    hashes = word_hashes(words)
    place = np.searchsorted(tests.vocabulary, hashes)
    place[place == len(tests.vocabulary)] = 0
    numbers = np.where(tests.vocabulary[place] == hashes, place + 1, 0) if len(tests.vocabulary) else place
    least = int(tests.length.min()) if len(tests.length) else 1
    known = np.concatenate([[0], np.cumsum(numbers > 0)])
    at = np.flatnonzero(known[least:] - known[:-least] == least) if len(hashes) >= least else np.empty(0, int)
    document = np.searchsorted(words.first, at, "right") - 1
    last = words.first[document + 1]
    at, document, last = (x[at + least <= last] for x in (at, document, last))
    places = at[:, None] + np.arange(window)
    rows = np.where(places < last[:, None], np.concatenate([numbers, np.zeros(window, numbers.dtype)])[places], 0)
    suffix_array = np.argsort(own := keys(rows), kind="stable")
    own = own[suffix_array]
    low = np.searchsorted(own, tests.low, "left")
    counts = np.searchsorted(own, tests.high, "right") - low
    test = np.repeat(np.arange(len(counts)), counts)
    found = suffix_array[ragged(low, counts)]
    start, document = at[found], document[found]
    # windows that follow each other in the document and in an item belong to the same run
    order = np.lexsort((start, tests.length[test], document))
    start, document, test = start[order], document[order], test[order]
    goes_on = np.zeros(len(start), bool)
    if len(tests.next) and len(start):
        pair = test[:-1] * len(tests.low) + test[1:]
        place = np.minimum(np.searchsorted(tests.next, pair), len(tests.next) - 1)
        goes_on[1:] = (np.diff(start) == 1) & (np.diff(document) == 0) & (tests.next[place] == pair)
    run = np.cumsum(~goes_on) - 1
    longest = np.bincount(run)[run] + tests.length[test] - 1 if len(run) else run
    return words.first, document, start, test, longest


def match_block(batches: Iterable[pa.RecordBatch], tests: Suffixes, window: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        first, document, start, test, longest = find(batch["text"], tests, window)
        length = tests.length[test]
        earlier = batch[MATCH].to_pylist()
        n_words = np.diff(first)
        bounds = np.searchsorted(document, np.arange(batch.num_rows + 1))
        out = []
        for i, old in enumerate(earlier):
            lo, hi = bounds[i], bounds[i + 1]
            if lo == hi:
                out.append((old or {"n_hit": 0, "item_ids": [], "longest_match": 0, "hit_from": [], "hit_to": []})
                           | {"n_words": int(n_words[i])})
                continue
            starts, ends = start[lo:hi] - first[i], start[lo:hi] - first[i] + length[lo:hi]
            if old:
                starts, ends = np.append(starts, old["hit_from"]).astype(int), np.append(ends, old["hit_to"]).astype(int)
            hit = np.concatenate([[False], covered(n_words[i], starts, ends), [False]])
            edges = np.flatnonzero(hit[1:] != hit[:-1])
            own = np.unique(test[lo:hi])
            items = np.unique(tests.items[ragged(tests.first[own], tests.first[own + 1] - tests.first[own])])
            names = ({tests.names[k] for k in items} | set(old["item_ids"] if old else ())) - {None}
            out.append({"n_words": int(n_words[i]), "n_hit": int(hit.sum()), "item_ids": sorted(names),
                        "longest_match": max(int(longest[lo:hi].max()), old["longest_match"] if old else 0),
                        "hit_from": edges[::2].tolist(), "hit_to": edges[1::2].tolist()})
        at = batch.schema.get_field_index(MATCH)
        yield batch.set_column(at, pa.field(MATCH, _ARROW_TYPE), pa.array(out, _ARROW_TYPE))


def with_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                 block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with a struct column ``benchmark_match`` (replaced if there is one).

    A match is a run of ``window`` words of an item (or a whole shorter item)
    that a document has too, compared in lower case (A to Z) without
    punctuation.  The struct has the document's number of words, the number of
    words inside matches and their ranges, the items matched (sorted as
    strings) and the length of the longest run of matches, each of which follows
    the one before in some item.  Null and empty texts have no words and no
    match; items without words match nothing; items without id match but have
    no name to list.  A benchmark of several blocks takes a pass for each.
    """
    sc = docs.sparkSession.sparkContext
    out = docs.withColumn(MATCH, F.lit(None).cast(MATCH_TYPE))
    for i, block in enumerate(list_or_empty(benchmark_blocks(benchmark, window, block_words), window)):
        if i:  # else one task would hold several blocks at a time
            out = written(out, "benchmark-matches")
        shared = sc.broadcast(block)
        out = out.mapInArrow(lambda batches, shared=shared: match_block(batches, shared.value, window), out.schema)
    return out


def list_or_empty(blocks: Iterator[Suffixes], window: int) -> Iterator[Suffixes]:
    """The blocks, or a single one without suffixes for an empty benchmark."""
    some = False
    for block in blocks:
        some = True
        yield block
    if not some:
        yield suffixes([], [], window)


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that quote no benchmark item, with their own columns."""
    return filtered(docs, lambda rows: with_matches(rows, benchmark, window).where(F.col(f"{MATCH}.n_hit") == 0))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside quoted benchmark passages, and the items quoted."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    match = F.col(MATCH)
    return with_matches(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select(
        "doc_id", match.n_words.alias("n_words"), match.n_hit.alias("n_hit"),
        F.size(match.item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(match.item_ids, ","), 256).alias("items_sha256"),
        (match.n_hit > 0).alias("contaminated"), match.longest_match.alias("longest_match"),
        match.hit_from.alias("hit_from"), match.hit_to.alias("hit_to"))
