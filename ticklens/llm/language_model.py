"""A hierarchical Pitman-Yor language model over words.

The words that follow a word sit in that word's restaurant: each word is
predicted from the one before it, whichever that is.  All these restaurants
share one parent, which shares the uniform distribution over the vocabulary.
Gibbs sweeps seat the customers of every restaurant anew, given the others;
predictive probabilities are built from averages over the last sweeps.

A pair of neighbours that occurs once sits at one table for certain, so sweeps
move only pairs that occur more often.  Words are dealt into blocks by their
hash, and a block holds the pairs that end in its words.  In a sweep each block
seats its customers and tells the blocks of the words before how many tables
those got; they answer with the totals, which the next sweep starts from.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.llm.sampling import held_out
from ticklens.llm.tables import Revised, shuffles_released, written
from ticklens.llm.words import SPACES, mixed, split_words, text_slices, word_hashes

SWEEPS = 5
BURN_IN = 2
STRENGTH = 1.0
#: Words and pairs that make up at least one in so many tokens are scored from shared tables; others are joined.
SHARED = 1 << 23
FOLDS = 7
HELD_ENTRIES = 2_000_000
#: Pairs are counted in 2 ** BLOCK_BITS blocks; sweeps join these into fewer ones of about so many pairs.
BLOCK_BITS = 10
BLOCK_PAIRS = 500_000
BATCH_BYTES = 4 << 20

_END = np.uint64(0x5E5E5E5E5E5E5E5E)


class Tokens(NamedTuple):
    word: np.ndarray  # hash
    context: np.ndarray  # hash of the word before; a text follows an end
    first: np.ndarray


def read_tokens(texts: pa.Array) -> Tokens:
    """Lower-cased words and one end per text, each with the one before it."""
    words = split_words(texts, SPACES, lower=True)
    hashes = np.insert(word_hashes(words), words.first[1:], _END)
    return Tokens(hashes, np.concatenate([[_END], hashes[:-1]]), words.first + np.arange(len(words.first)))


def pair_keys(words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """One number for both hashes; ``pair_key`` is the same for columns."""
    return words ^ (contexts << np.uint64(1) | contexts >> np.uint64(63))


def pair_key() -> Column:
    context = F.col("context")
    return F.col("word").bitwiseXOR(F.shiftleft(context, 1).bitwiseOR(F.shiftrightunsigned(context, 63)))


def pair_sums(words: np.ndarray, contexts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each distinct word and context once, with the sum of its counts."""
    keys = pair_keys(words, contexts)
    order = np.argsort(keys)
    first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    return words[order[first]], contexts[order[first]], np.add.reduceat(counts[order], first)


class Part(NamedTuple):
    """One row of numbers for a block; several rows of ``values`` per key are one after another."""

    block: int
    kind: int
    key: np.ndarray
    other: np.ndarray
    values: np.ndarray
    sums: tuple[float, ...] = ()  # what all blocks together are asked for


PARTS = "block int, kind int, key binary, other binary, values binary, sums array<double>"
#: Kinds of parts: pairs seen once (key: pair); other pairs (word, context, and rows n, kept tables); words (rows of ``Words``);
#: tables that words got as contexts, from pairs seen once and from others; totals sent back; counts of the whole block.
#: For scoring: what pairs own (key: pair), tokens whose pair is looked up there, and sums over documents.
ONCE, PAIRS, WORDS, SEATED_ONCE, SEATED, TOTALS, COUNTS, OWN, TOKENS, DOCUMENTS = range(10)
_NONE = np.empty(0, np.uint64)


class Vocabulary(NamedTuple):
    """Rows of the parts of kind WORDS."""

    n: np.ndarray
    once: np.ndarray  # customers at the parent from pairs seen once
    customers: np.ndarray
    tables: np.ndarray
    share: np.ndarray  # average over the sweeps kept
    seated_once: np.ndarray  # tables in its own restaurant
    seated: np.ndarray  # average over the sweeps kept


def packed(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on, since these compress well."""
    return numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def unpacked(data: pa.Buffer, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def as_batch(parts: list[Part]) -> pa.RecordBatch:
    block, kind, key, other, values, sums = zip(*parts)
    numbers = [pa.array([packed(np.ascontiguousarray(x)) for x in column], pa.binary()) for column in (key, other, values)]
    return pa.RecordBatch.from_arrays([pa.array(block, pa.int32()), pa.array(kind, pa.int32()), *numbers, pa.array(sums, pa.list_(pa.float64()))], list(Part._fields))


def as_batches(parts: Iterable[Part]) -> Iterator[pa.RecordBatch]:
    """Batches of a few MB, so that a task never holds its parts a second time."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += part.key.nbytes + part.other.nbytes + part.values.nbytes
        if size > BATCH_BYTES:
            yield as_batch(held)
            held, size = [], 0
    if held:
        yield as_batch(held)


def read_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[Part]:
    for batch in batches:
        block, kind, key, other, values, _ = batch.columns
        for i, (at, what) in enumerate(zip(block.to_pylist(), kind.to_pylist())):
            yield Part(at, what, unpacked(key[i].as_buffer(), np.uint64), unpacked(other[i].as_buffer(), np.uint64),
                       unpacked(values[i].as_buffer(), np.float32 if what == TOKENS else np.float64))


def by_block(parts: DataFrame) -> DataFrame:
    """Each block's parts one after another in one task."""
    return parts.repartition("block").sortWithinPartitions("block", "kind")


def cut(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The blocks that sorted hashes belong to, each with its range."""
    blocks = (keys >> np.uint64(64 - bits)).astype(np.int64)
    first = np.flatnonzero(np.diff(blocks, prepend=-1))
    for a, b in zip(first, np.append(first[1:], len(keys))):
        yield int(blocks[a]), slice(a, b)


def count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words, contexts and counts by block, summed within a task as far as memory allows."""
    held: list[tuple[np.ndarray, ...]] = []

    def summed() -> tuple[np.ndarray, ...]:
        return pair_sums(*(np.concatenate(column) for column in zip(*held)))

    def rows(words: np.ndarray, contexts: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.argsort(words)
        words = words[order]
        return as_batches(Part(block, PAIRS, words[at], contexts[order[at]], counts[order[at]].astype(float)) for block, at in cut(words, BLOCK_BITS))

    for batch in text_slices(batches):
        tokens = read_tokens(batch["text"])
        held.append(pair_sums(tokens.word, tokens.context, np.ones(len(tokens.word), np.int64)))
        if sum(len(words) for words, *_ in held) > HELD_ENTRIES:
            held = [summed()]
            if len(held[0][0]) > HELD_ENTRIES // 2:
                yield from rows(*held.pop())
    if held:
        held = [summed()]
        yield from rows(*held.pop())


def sum_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of whole blocks: their pairs, words, and what pairs seen once add to the words before."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def before_once() -> Iterator[pa.RecordBatch]:
        contexts, place = np.unique(np.concatenate([c for c, _ in held]), return_inverse=True)
        seated = np.bincount(place, np.concatenate([n for _, n in held]))
        return as_batches(Part(to, SEATED_ONCE, contexts[at], _NONE, seated[at]) for to, at in cut(contexts, BLOCK_BITS))

    for block, parts in groupby(read_parts(batches), lambda part: part.block):
        words, contexts, n = pair_sums(*(np.concatenate(x) for x in zip(*((p.key, p.other, p.values) for p in parts))))
        known, place = np.unique(words, return_inverse=True)
        customers, once = np.bincount(place), np.bincount(place, n == 1)
        more = n > 1
        zero = np.zeros(len(known))
        held.append(np.unique(contexts[~more], return_counts=True))
        yield from as_batches([
            Part(block, ONCE, pair_keys(words[~more], contexts[~more]), _NONE, np.empty(0)),
            Part(block, PAIRS, words[more], contexts[more], np.concatenate([n[more], np.zeros(more.sum())])),
            Part(block, WORDS, known, _NONE, np.concatenate(Vocabulary(np.bincount(place, n), once, customers.astype(float), zero + 1, zero, zero, zero)),
                 (float(customers.sum()), float(len(known)))),
            Part(block, COUNTS, _NONE, _NONE, np.empty(0), tuple(map(float, (n.sum(), len(known), (~more).sum(), (n == 2).sum(), (customers == 1).sum(), (customers == 2).sum()))))])
        if sum(len(c) for c, _ in held) > HELD_ENTRIES:
            if any(len(c) for c, _ in held):
                yield from before_once()
            held = []
    if any(len(c) for c, _ in held):
        yield from before_once()


def sit_down(customers: np.ndarray, opens: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Seat the customers of each dish one after another; the number of tables they take.

    ``opens`` is the weight of a new table.  After 64 customers they come in
    groups of one in twenty, in which the chance of a new table hardly moves.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    active, seated = np.flatnonzero(customers > 1), 1
    while len(active):
        group = max(1, seated // 20) if seated > 64 else 1
        come = np.minimum(customers[active] - seated, group)
        chance = opens[active] / (opens[active] + seated - discount * tables[active])
        tables[active] += rng.binomial(come, chance)
        seated += group
        active = active[customers[active] > seated]
    return tables


class Parent(NamedTuple):
    """What all blocks know of the restaurants and their parent."""

    discount: float
    own_discount: float
    weight: float  # of one customer
    new: float  # probability of a word never seen

    def share(self, words: Vocabulary) -> np.ndarray:
        return (words.customers - self.own_discount * words.tables) * self.weight + self.new


def seat_customers(batches: Iterable[pa.RecordBatch], parent: Parent, sweep: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Seat the customers of each block anew; before the first sweep every pair has one table."""
    for block, parts in groupby(read_parts(batches), lambda part: part.block):
        own: dict[int, list[Part]] = {}
        for part in parts:
            own.setdefault(part.kind, []).append(part)
        known = np.concatenate([p.key for p in own[WORDS]])
        words = Vocabulary(*np.hstack([p.values.reshape(-1, len(p.key)) for p in own[WORDS]]))
        word, context = (np.concatenate([p[at] for p in own[PAIRS]]) for at in (2, 3))
        n, kept = np.hstack([p.values.reshape(2, -1) for p in own[PAIRS]])
        if sweep < 0:
            order = np.argsort(known)
            known, words = known[order], Vocabulary(*(x[order] for x in words))
            order = np.lexsort((word, context))
            word, context, n = word[order], context[order], n[order]
        first = np.flatnonzero(np.diff(context, prepend=~context[:1]))
        tables = np.ones(len(word), np.int64)
        if sweep >= 0:
            rng = np.random.default_rng([sweep, block])
            share, place = parent.share(words), np.searchsorted(known, word)
            # blocks answer in the order of their words, which is that of the contexts here
            answers = sorted(own.get(TOTALS, []), key=lambda p: p.other[0])
            seated = np.repeat(np.concatenate([np.empty(0), *(p.values for p in answers)]), np.diff(np.append(first, len(word))))
            tables = sit_down(n.astype(np.int64), (STRENGTH + parent.discount * seated) * share[place], parent.discount, rng)
            customers = words.once + np.bincount(place, tables, len(known))
            at_parent = sit_down(customers.astype(np.int64), np.full(len(known), parent.new / parent.weight), parent.own_discount, rng)
            average = words.share + share / (SWEEPS - BURN_IN) if sweep > BURN_IN else words.share
            words = words._replace(customers=customers, tables=at_parent.astype(float), share=average)
            kept = kept + tables if sweep >= BURN_IN else kept
        before, sums = context[first], np.add.reduceat(tables, first).astype(float) if len(first) else np.empty(0)
        yield from as_batches([Part(block, PAIRS, word, context, np.concatenate([n, kept])), Part(block, WORDS, known, _NONE, np.concatenate(words)),
                        *own.get(SEATED_ONCE, []),
                        *(Part(to, SEATED, before[at], np.array([block], np.uint64), sums[at]) for to, at in cut(before, bits))])


def add_tables(batches: Iterable[pa.RecordBatch], sweep: int) -> Iterator[pa.RecordBatch]:
    """Add up the tables in the restaurants of each block's words, and answer every block that seated some there."""
    for block, parts in groupby(read_parts(batches), lambda part: part.block):
        told = []
        for part in parts:  # in the order of their kinds
            if part.kind == PAIRS:
                yield from as_batches([part])
            elif part.kind == WORDS:
                known, words = part.key, Vocabulary(*part.values.reshape(-1, len(part.key)))
            else:
                told.append((part, np.searchsorted(known, part.key)))
        once, more = (sum((np.bincount(at, p.values, len(known)) for p, at in told if p.kind == kind), np.zeros(len(known))) for kind in (SEATED_ONCE, SEATED))
        words = words._replace(seated_once=words.seated_once + once)
        seated = words.seated_once + more
        if sweep >= BURN_IN:
            words = words._replace(seated=words.seated + seated / (SWEEPS - BURN_IN))
        yield from as_batches([Part(block, WORDS, known, _NONE, np.concatenate(words), (words.customers.sum(), words.tables.sum())),
                        *(Part(int(p.other[0]), TOTALS, _NONE, np.array([block], np.uint64), seated[at]) for p, at in told if p.kind == SEATED)])


def word_rows(batches: Iterable[pa.RecordBatch], parent: Parent) -> Iterator[pa.RecordBatch]:
    for part in read_parts(batches):
        words = Vocabulary(*part.values.reshape(-1, len(part.key)))
        share = words.share + parent.share(words) / (SWEEPS - BURN_IN)
        yield pa.RecordBatch.from_arrays([pa.array(part.key.view(np.int64)), pa.array(words.n.astype(np.int64)),
                                          pa.array(STRENGTH + parent.discount * words.seated), pa.array(share)], ["word", "n", "strength", "share"])


def read_pairs(part: Part, discount: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs, how often they occur, and their customers less the discounts of their tables."""
    if part.kind == ONCE:
        return part.key, np.ones(len(part.key)), np.full(len(part.key), 1 - discount)
    n, kept = part.values.reshape(2, -1)
    return pair_keys(part.key, part.other), n, n - discount / (SWEEPS - BURN_IN) * kept


def pair_rows(batches: Iterable[pa.RecordBatch], discount: float) -> Iterator[pa.RecordBatch]:
    for part in read_parts(batches):
        pair, n, own = read_pairs(part, discount)
        yield pa.RecordBatch.from_arrays([pa.array(pair.view(np.int64)), pa.array(n.astype(np.int64)), pa.array(own)], ["pair", "n", "own"])


def deal_pairs(batches: Iterable[pa.RecordBatch], discount: float, shared: float) -> Iterator[pa.RecordBatch]:
    """What pairs own, by the block of the pair; those that occur ``shared`` times are left out, unless they occur once."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def dealt() -> Iterator[pa.RecordBatch]:
        pairs, own = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(pairs)
        pairs = pairs[order]
        return as_batches(Part(block, OWN, pairs[at], _NONE, own[order[at]]) for block, at in cut(pairs, BLOCK_BITS))

    for part in read_parts(batches):
        pair, n, own = read_pairs(part, discount)
        kept = (n < shared) | (n == 1)
        held.append((pair[kept], own[kept]))
        if sum(len(x) for x, _ in held) > HELD_ENTRIES // 2:
            yield from dealt()
            held = []
    if held:
        yield from dealt()


class Model(NamedTuple):
    words: DataFrame  # word, n, strength: what it leaves to the parent as a context, share: its probability there
    pairs: DataFrame  # pair, n, own: customers less the discounts of their tables
    parts: DataFrame  # the same pairs by block
    discount: float
    unknown: float  # the parent's probability of a word never seen
    n_tokens: int
    n_words: int


def train(docs: DataFrame) -> Model:
    """Learn from every text of ``docs``; null counts as empty."""
    with shuffles_released(docs.sparkSession):
        return learn(docs)


def learn(docs: DataFrame) -> Model:
    kind = F.col("kind")
    counts, seating = Revised(docs.sparkSession, "pairs"), Revised(docs.sparkSession, "seating")
    counted = counts.write(by_block(docs.select("text").mapInArrow(count_pairs, PARTS)).mapInArrow(sum_blocks, PARTS))

    def sums(parts: DataFrame, of: int, n: int) -> tuple[float, ...]:
        return parts.where(kind == of).agg(*(F.coalesce(F.sum(F.get("sums", F.lit(i))), F.lit(0.0)) for i in range(n))).first()

    n_tokens, n_words, once, twice, alone, two = sums(counted, COUNTS, 6)
    discount, own_discount = (once + 1) / (once + 2 * twice + 2), (alone + 1) / (alone + 2 * two + 2)

    def parent(state: DataFrame) -> Parent:
        customers, tables = sums(state, WORDS, 2)
        weight = 1 / (STRENGTH + customers)
        return Parent(discount, own_discount, weight, (STRENGTH + own_discount * tables) / (n_words + 1) * weight)

    more = counted.where(kind == PAIRS).agg(F.coalesce(F.sum(F.octet_length("key") / 8), F.lit(0))).first()[0]
    bits = min(BLOCK_BITS, max(6, int(more // BLOCK_PAIRS).bit_length()))
    state = counted.where(kind.isin(PAIRS, WORDS, SEATED_ONCE)).withColumn("block", F.shiftright("block", BLOCK_BITS - bits))
    now, unknown = parent(state), 0.0
    for sweep in range(-1, SWEEPS):
        seated = by_block(state).mapInArrow(partial(seat_customers, parent=now, sweep=sweep, bits=bits), PARTS)
        state = seating.write(by_block(seated).mapInArrow(partial(add_tables, sweep=sweep), PARTS))
        now = parent(state)
        if sweep < 0:
            counted = counts.write(counted.where(kind == ONCE))
        if sweep >= BURN_IN:
            unknown += now.new / (SWEEPS - BURN_IN)
    words = state.where(kind == WORDS).mapInArrow(partial(word_rows, parent=now), "word long, n long, strength double, share double")
    often = state.where(kind == PAIRS)
    pairs, single = (x.mapInArrow(partial(pair_rows, discount=discount), "pair long, n long, own double") for x in (often, counted))
    # the number is given for pairs seen once, so that a query for frequent ones does not read them
    single = single.select("pair", F.lit(1).cast("long").alias("n"), "own")
    return Model(words, pairs.union(single), often.union(counted), discount, unknown, int(n_tokens), int(n_words))


class Shared(NamedTuple):
    """What the most frequent words and pairs are scored from, sorted by hash."""

    word: np.ndarray
    n: np.ndarray
    strength: np.ndarray
    share: np.ndarray
    pair: np.ndarray
    own: np.ndarray


def find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each wanted number among the sorted known ones, and whether it is there."""
    if not len(known):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return place, known[place] == wanted


def find_words(tokens: Tokens, shared: Shared) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of each token and of the one before it, and whether both are shared."""
    place, there = find(shared.word, tokens.word)
    end, end_there = find(shared.word, np.array([_END]))
    return place, np.concatenate([end, place[:-1]]), there & np.concatenate([end_there, there[:-1]])


def token_parts(ids: pa.Array, pairs: np.ndarray, backing: np.ndarray) -> Iterator[Part]:
    """Tokens whose pair is looked up in its block; documents without id have a mark after their id."""
    order = np.argsort((pairs >> np.uint64(64 - BLOCK_BITS)).astype(np.uint16), kind="stable")
    number, none, pairs, backing = ids.fill_null(0).to_numpy()[order], ids.is_null().to_numpy(zero_copy_only=False)[order], pairs[order], backing[order].astype(np.float32)
    for block, at in cut(pairs, BLOCK_BITS):
        yield Part(block, TOKENS, pairs[at], np.concatenate([number[at], none[at]]), backing[at])


def document_part(block: int, ids: pa.Array, sums: list[np.ndarray]) -> Part:
    """Rows n_tokens, n_known, base and score."""
    return Part(block, DOCUMENTS, _NONE, np.concatenate([ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)]), np.concatenate(sums).astype(float))


def score_common(batches: Iterable[pa.RecordBatch], shared: Shared, divisor: float) -> Iterator[pa.RecordBatch]:
    """Sums over the common words of each document, and its tokens with other pairs of common words.

    The probability of a word is (own + backing) / (strength + customers); here
    all of it is known but ``own``, which is the pair's.
    """
    for batch in text_slices(batches):
        tokens = read_tokens(batch["text"])
        place, before, common = find_words(tokens, shared)
        at = np.flatnonzero(common)
        place, before = place[at], before[at]
        backing = shared.strength[before] * shared.share[place]
        keys = pair_keys(tokens.word[at], tokens.context[at])
        pair, found = find(shared.pair, keys)
        base, score = np.zeros(len(common)), np.zeros(len(common))
        base[at] = np.log10((shared.n[place] + 1) / divisor)
        score[at] = -np.log10(STRENGTH + shared.n[before])
        score[at[found]] += np.log10(shared.own[pair[found]] + backing[found])
        sums = [np.add.reduceat(x, tokens.first[:-1]) for x in (common.astype(np.int64), base, score)]
        rare = np.flatnonzero(~found)
        document = np.repeat(np.arange(batch.num_rows), np.diff(tokens.first))[at[rare]]
        spread = int(mixed(tokens.word[:1] + np.uint64(len(common)))[0] >> np.uint64(64 - BLOCK_BITS))
        yield from as_batches([document_part(spread, batch["doc_id"], [np.diff(tokens.first), *sums]),
                        *token_parts(batch["doc_id"].take(pa.array(document)), keys[rare], backing[rare])])


def joined_batches(batches: Iterable[pa.RecordBatch], rows: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Batches of at least so many rows, as far as there are more."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.concat_batches(held)
            held = []
    if sum(b.num_rows for b in held):
        yield pa.concat_batches(held)


def deal_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in joined_batches(batches):
        pairs = batch["pair"].to_numpy().view(np.uint64)
        sums = [np.zeros(len(pairs)), *(batch[c].to_numpy() for c in ("n_known", "base", "score"))]
        yield from as_batches([document_part(int(pairs[0] >> np.uint64(64 - BLOCK_BITS)), batch["doc_id"], sums),
                        *token_parts(batch["doc_id"], pairs, batch["backing"].to_numpy())])


def look_up_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of documents, each with its sums or with what its tokens in some blocks add to the score."""
    held: list[pa.Table] = []

    def documents(part: Part) -> pa.Array:
        number, none = part.other.view(np.int64).reshape(2, -1)
        return pa.array(number, mask=none > 0)

    def added() -> pa.Table:
        return pa.concat_tables(held).group_by("doc_id", use_threads=False).aggregate([("score", "sum")]).rename_columns(["doc_id", "score"])

    for _, parts in groupby(read_parts(batches), lambda part: part.block):
        known: list[Part] = []
        pairs = own = None
        for part in parts:  # in the order of their kinds
            if part.kind == OWN:
                known.append(part)
            elif part.kind == DOCUMENTS:
                n_tokens, n_known, base, score = part.values.reshape(4, -1)
                yield pa.RecordBatch.from_arrays([documents(part), pa.array(n_tokens.astype(np.int64)), pa.array(n_known.astype(np.int64)), pa.array(base), pa.array(score)], _SUMS)
            else:
                if pairs is None:
                    pairs, own = (np.concatenate([empty, *(p[at] for p in known)]) for empty, at in ((_NONE, 2), (np.empty(0), 4)))
                    order = np.argsort(pairs)
                    pairs, own = pairs[order], np.append(own[order], 0.0)
                place, found = find(pairs, part.key)
                held.append(pa.table({"doc_id": documents(part), "score": np.log10(own[np.where(found, place, -1)] + part.values)}))
        if sum(t.num_rows for t in held) > HELD_ENTRIES:
            held = [added()]
            if held[0].num_rows > HELD_ENTRIES // 2:
                yield from with_no_counts(held.pop())
    if held:
        yield from with_no_counts(added())


_SUMS = ["doc_id", "n_tokens", "n_known", "base", "score"]


def with_no_counts(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    zero = np.zeros(rows.num_rows)
    yield from pa.table([rows["doc_id"], zero.astype(np.int64), zero.astype(np.int64), zero, rows["score"]], _SUMS).to_batches()


def rare_tokens(batches: Iterable[pa.RecordBatch], shared: Shared) -> Iterator[pa.RecordBatch]:
    """The tokens that ``score_common`` leaves out."""
    for batch in text_slices(batches):
        tokens = read_tokens(batch["text"])
        rare = np.flatnonzero(~find_words(tokens, shared)[2])
        document = np.repeat(np.arange(batch.num_rows), np.diff(tokens.first))[rare]
        yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(document)), pa.array(tokens.word[rare].view(np.int64)),
                                          pa.array(tokens.context[rare].view(np.int64))], ["doc_id", "word", "context"])


def share_frequent(model: Model) -> Shared:
    often = F.col("n") * SHARED >= model.n_tokens
    words, pairs = model.words.where(often).toArrow(), model.pairs.where(often & (F.col("n") > 1)).select("pair", "own").toArrow()
    word, pair = words["word"].to_numpy().view(np.uint64), pairs["pair"].to_numpy().view(np.uint64)
    by_word, by_pair = np.argsort(word), np.argsort(pair)
    return Shared(word[by_word], *(words[c].to_numpy()[by_word] for c in ("n", "strength", "share")), pair[by_pair], pairs["own"].to_numpy()[by_pair])


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """Per doc_id ``n_tokens, n_known, train_tokens, base_score, score``.

    ``score`` is the log10 probability of the text with its end, and
    ``base_score`` that of single words with one added to each count.  Null and
    empty texts are an end alone.  Rows that repeat a doc_id are scored as one.
    """
    divisor = float(model.n_tokens + model.n_words + 1)
    sent = docs.sparkSession.sparkContext.broadcast(share_frequent(model))
    texts = docs.select("doc_id", "text")
    common = texts.mapInArrow(lambda batches: score_common(batches, sent.value, divisor),
                              PARTS)
    before = model.words.select(F.col("word").alias("context"), F.col("n").alias("customers"), "strength")
    rare = (texts.mapInArrow(lambda batches: rare_tokens(batches, sent.value), "doc_id long, word long, context long")
            .join(model.words.drop("strength"), "word", "left").join(before, "context", "left")
            .select("doc_id", pair_key().alias("pair"),
                    (F.coalesce("strength", F.lit(STRENGTH)) * F.coalesce("share", F.lit(model.unknown))).cast("float").alias("backing"),
                    F.col("n").isNotNull().cast("long").alias("n_known"),
                    F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(divisor)).alias("base"),
                    (-F.log10(STRENGTH + F.coalesce("customers", F.lit(0)))).alias("score")))
    with shuffles_released(docs.sparkSession):
        others = written(rare.mapInArrow(deal_tokens, PARTS), "tokens")
    # both words of a shared pair are shared too, so its tokens never get here
    own = model.parts.mapInArrow(partial(deal_pairs, discount=model.discount, shared=model.n_tokens / SHARED), PARTS)
    parts = common.union(others).union(own)
    found = by_block(parts).mapInArrow(look_up_pairs, "doc_id long, n_tokens long, n_known long, base double, score double")
    return found.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.sum("base").alias("base_score"), F.sum("score").alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of those that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score_documents(docs, train(docs.where(~held_out(FOLDS))))
    return scored.select("doc_id", held_out(FOLDS).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
