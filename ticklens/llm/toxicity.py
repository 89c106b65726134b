"""Toxicity scores from weak supervision.

Many small voters look at a text: does it have a known insult, a word stem that
labelled toxic texts have and clean ones lack, or a pattern such as shouting?
A generative label model estimates how often each voter fires on toxic and on
clean texts and how much voters repeat each other, and turns the votes into
probabilities.  A logistic regression trained on those scores every document by
its votes and by how often each of its words occurs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.llm.sampling import first_by_hash, held_out
from ticklens.llm.tables import filtered, written
from ticklens.llm.words import PUNCTUATION, Words, byte_sums, split_words, text_bytes, text_slices, window_hashes, word_hashes

#: Common English insults, voters that need no labels.
INSULTS = ("idiot", "idiots", "moron", "morons", "loser", "losers", "scum", "stupid", "worthless", "pathetic",
           "disgusting", "trash", "clown", "clowns", "dumb", "imbecile", "bastard", "bitch", "asshole", "retard")
#: Lengths of the stems that may vote; the last is longer than most words, so whole words vote too.
STEM_BYTES = (4, 6, 8, 12, 255)
MAX_LABELLED = 20_000
MAX_STEMS = 400
#: Least share of toxic texts among those with a stem that votes.
PURITY = 0.8
#: Least log-likelihood gain, in nats, of a stem that votes.
EVIDENCE = 8.0
#: Least weight of a label, in nats, so that few or noisy voters cannot talk all labels away.
LABEL_WEIGHT = 6.0
#: Words count by their hash, in so many columns of the linear classifier.
WORD_COLUMNS = 1 << 14
THRESHOLD = 0.3
FOLDS = 4


class Model(NamedTuple):
    stems: np.ndarray  # sorted hashes of the stems that vote
    weights: np.ndarray  # one per voter: stems, insults, patterns; then the number of votes and the constant; then hashed words


class Counts(NamedTuple):
    """How often the words of each text occur: one entry per text and word column."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray


def stem_hashes(words: Words, size: int, total: np.ndarray) -> np.ndarray:
    """Hashes of the first ``size`` bytes of each word, up to the end of a character."""
    data = np.append(words.data, np.uint8(0))
    end = np.minimum(words.start + size, words.end)
    for _ in range(3):
        end = end + ((end < words.end) & (data[np.minimum(end, len(data) - 1)] & 0xC0 == 0x80))
    return word_hashes(words._replace(end=end), total) ^ np.uint64(size)


def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the smallest hash of four consecutive words, which near copies mostly share."""
    for batch in text_slices(batches):
        words = split_words(batch["text"], PUNCTUATION, lower=True)
        hashes = window_hashes(np.append(word_hashes(words), np.zeros(4, np.uint64)), 4)
        some = np.flatnonzero(np.diff(words.first))
        least = np.zeros(batch.num_rows, np.uint64)
        if len(some):
            # windows that run into the next document are left out, unless there is no other
            last = np.maximum(words.first[1:] - 4, words.first[:-1])[words.document()]
            usable = np.where(np.arange(len(last)) <= last, hashes[:len(last)], np.uint64(2**64 - 1))
            least[some] = np.minimum.reduceat(usable, words.first[some])
        yield batch.append_column("sketch", pa.array(least.view(np.int64)))


def count_stems(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slice and stem: the number of toxic and of all texts that have it."""
    for batch in text_slices(batches):
        words = split_words(batch["text"], PUNCTUATION, lower=True)
        toxic, total = batch["toxic"].to_numpy(zero_copy_only=False).astype(np.int64), byte_sums(words.data)
        for size in STEM_BYTES:
            pairs = np.unique(np.rec.fromarrays([stem_hashes(words, size, total), words.document()]))
            stems, place = np.unique(pairs.f0, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(stems.view(np.int64)), pa.array(np.bincount(place, toxic[pairs.f1], len(stems)).astype(np.int64)),
                 pa.array(np.bincount(place, minlength=len(stems)))], ["stem", "toxic", "all"])


def word_counts(texts: pa.Array) -> Counts:
    """Hashed words of every text, weighted by the logarithm of how often they occur."""
    words = split_words(texts, PUNCTUATION, lower=True)
    column = (word_hashes(words) % np.uint64(WORD_COLUMNS)).astype(np.int64)
    places, n = np.unique(words.document() * WORD_COLUMNS + column, return_counts=True)
    return Counts(places // WORD_COLUMNS, places % WORD_COLUMNS, np.log1p(n).astype(np.float32))


def votes(texts: pa.Array, stems: np.ndarray) -> np.ndarray:
    """Which voters fire: a column for each stem, then for each insult, then for each pattern."""
    words = split_words(texts, PUNCTUATION, lower=True)
    document, total = words.document(), byte_sums(words.data)
    insults = word_hashes(split_words(pa.array(INSULTS)))
    out = np.zeros((len(texts), len(stems) + len(INSULTS) + 2), bool)
    for known, hashes, shift in (*((stems, stem_hashes(words, size, total), 0) for size in STEM_BYTES),
                                 (np.sort(insults), word_hashes(words, total), len(stems))):
        if len(known):
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[place] == hashes
            out[document[hit], place[hit] + shift] = True
    data, offsets = text_bytes(texts)
    capital = np.concatenate([[0], np.cumsum((data >= 65) & (data <= 90))])[offsets]
    small = np.concatenate([[0], np.cumsum((data >= 97) & (data <= 122))])[offsets]
    marks = np.concatenate([[0, 0], np.cumsum((data[1:] == 33) & (data[:-1] == 33))])[offsets] if len(data) else offsets
    out[:, -2] = np.diff(capital) > np.diff(small) + 10
    out[:, -1] = np.diff(marks) > 0
    return out


def vote_batches(batches: Iterable[pa.RecordBatch], stems: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        packed, words = np.packbits(votes(batch["text"], stems), axis=1), word_counts(batch["text"])
        cuts = np.searchsorted(words.row, np.arange(1, batch.num_rows))
        yield pa.RecordBatch.from_arrays(
            [batch["toxic"], *(pa.array([row.tobytes() for row in rows], pa.binary()) for rows in (
                packed, np.split(words.column.astype("<u2"), cuts), np.split(words.value.astype("<f4"), cuts)))],
            ["toxic", "votes", "columns", "values"])


def posterior_labels(fired: np.ndarray, labels: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Probability that each text is toxic, by expectation maximisation over the voters.

    ``labels`` start the estimate.  After that a label is one vote more, for
    either class, and weighs as much as labels agree with what the other voters
    say without them, but no less than ``LABEL_WEIGHT``; so it can be overruled
    by clear votes only.  Voters that fire together within
    a class share their weight, so copies of a voter count as one.  A voter that
    does not fire abstains: it knows one language or topic and says nothing of
    others.
    """
    y, silent = labels.astype(float), ~fired.any(axis=1)
    for _ in range(rounds):
        # a text without any vote says nothing, so the rate among those is theirs alone
        prior = np.where(silent, (y[silent].sum() + 1) / (silent.sum() + 10), (y.sum() + 1) / (len(y) + 10))
        on_toxic = (y @ fired + 0.1) / (y.sum() + 1)
        on_clean = ((1 - y) @ fired + 0.1) / ((1 - y).sum() + 10)
        rest = fired - np.outer(y, on_toxic)
        rest -= np.outer(1 - y, on_clean)
        spread = np.sqrt(np.einsum("ij,ij->j", rest, rest)) + 1e-9
        share = 1 / np.maximum(1, np.clip(rest.T @ rest / np.outer(spread, spread), 0, 1).sum(axis=0))
        log_odds = np.log(prior / (1 - prior)) + fired @ (share * np.log(on_toxic / on_clean))
        voted = probability(log_odds)
        right, wrong = (voted @ labels + 1) / (voted.sum() + 2), ((1 - voted) @ labels + 1) / ((1 - voted).sum() + 2)
        y = probability(log_odds + np.where(labels > 0, np.maximum(np.log(right / wrong), LABEL_WEIGHT),
                                            np.minimum(np.log((1 - right) / (1 - wrong)), -LABEL_WEIGHT)))
    return y


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def features(fired: np.ndarray) -> np.ndarray:
    return np.column_stack([fired, np.log1p(fired[:, :-2].sum(axis=1)), np.ones(len(fired))]).astype(float, copy=False)


def line(x: np.ndarray, words: Counts, w: np.ndarray) -> np.ndarray:
    """The linear classifier's value for every text."""
    # a matrix product would start threads of its own inside a task, which cost more than they bring
    return np.einsum("ij,j->i", x, w[:x.shape[1]]) + np.bincount(words.row, words.value * w[x.shape[1]:][words.column], len(x))


def fit_line(x: np.ndarray, words: Counts, y: np.ndarray, penalty: float = 0.3, word_penalty: float = 3.0,
             rounds: int = 15) -> np.ndarray:
    """Logistic regression on probabilities ``y`` by Newton's method, each step solved by conjugate gradients.

    The last column of ``x`` is not penalised.
    """
    ridge = np.concatenate([np.full(x.shape[1], penalty), np.full(WORD_COLUMNS, word_penalty)])
    ridge[x.shape[1] - 1] = 1e-3

    def back(r: np.ndarray) -> np.ndarray:
        return np.concatenate([r @ x, np.bincount(words.column, words.value * r[words.row], WORD_COLUMNS)])

    w = np.zeros(len(ridge))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(line(x, words, w), -30, 30)))
        slope = p * (1 - p)
        left = back(y - p) - ridge * w
        step, along, size = np.zeros(len(w)), left, left @ left
        enough = max(1e-2 * size, 1e-8)
        for _ in range(100):
            if size < enough:
                break
            curved = back(slope * line(x, words, along)) + ridge * along
            length = size / (along @ curved)
            step, left = step + length * along, left - length * curved
            size, before = left @ left, size
            along = left + size / before * along
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-2:
            break
    return w


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Model:
    """Fit on at most ``max_labelled`` labelled documents, none of them held out.

    Without usable labels the insults vote with fixed rates.
    """
    chosen = labels.where(~held_out(FOLDS) & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sample = docs.select("text", "doc_id").join(F.broadcast(first_by_hash(chosen, max_labelled)), "doc_id").select("text", "toxic")
    # many near copies of one toxic text would make all its words look toxic
    sample = written(sample.mapInArrow(sketch_batches, "text string, toxic int, sketch long").dropDuplicates(["sketch", "toxic"]),
                     "labelled")
    counts = sample.mapInArrow(count_stems, "stem long, toxic long, all long").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("all").alias("all"))
    total = sample.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    rate = ((total[0] or 0) + 1) / (total[1] + 10)
    share = (F.col("toxic") + 0.1) / (F.col("all") + 0.2)
    gain = F.col("toxic") * F.log(share / rate) + (F.col("all") - F.col("toxic")) * F.log((1 - share) / (1 - rate))
    found = counts.where((share > PURITY) & (gain > EVIDENCE)).orderBy(F.desc(gain), "stem").limit(MAX_STEMS).select("stem").toPandas()
    stems = np.sort(found["stem"].to_numpy(np.int64).view(np.uint64))
    rows = sample.mapInArrow(partial(vote_batches, stems=stems), "toxic int, votes binary, columns binary, values binary").toPandas()
    width = len(stems) + len(INSULTS) + 2
    fired = np.array([np.unpackbits(np.frombuffer(v, np.uint8))[:width] for v in rows["votes"]], bool).reshape(-1, width)
    words = Counts(np.repeat(np.arange(len(rows), dtype=np.int32), [len(c) // 2 for c in rows["columns"]]),
                   np.frombuffer(b"".join(rows["columns"]), "<u2"), np.frombuffer(b"".join(rows["values"]), "<f4"))
    # made-up examples, one per insult and one clean, so that insults never seen still count
    prior = np.zeros((len(INSULTS) + 1, width), bool)
    prior[np.arange(len(INSULTS)), len(stems) + np.arange(len(INSULTS))] = True
    fired = np.concatenate([fired, prior, np.zeros((5 * len(INSULTS), width), bool)])
    known = np.concatenate([rows["toxic"].to_numpy(float), np.ones(len(INSULTS)), np.zeros(5 * len(INSULTS) + 1)])
    # before the features are built, so that the driver never holds both sets of matrices
    toxic = posterior_labels(fired.astype(float), known)
    return Model(stems, fit_line(features(fired), words, toxic))


def score_batches(batches: Iterable[pa.RecordBatch], model: Model, name: str) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        value = line(features(votes(batch["text"], model.stems)), word_counts(batch["text"]), model.weights)
        yield batch.append_column(pa.field(name, pa.float64()), pa.array(1 / (1 + np.exp(-np.clip(value, -30, 30)))))


def with_scores(docs: DataFrame, labels: DataFrame, name: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``name`` from 0 to 1 (replaced if there is one), higher for texts likelier toxic.

    Null and empty texts get the score of a text without votes and words.
    """
    model, docs = train(docs, labels), docs.drop(name)
    return docs.mapInArrow(partial(score_batches, model=model, name=name), docs.withColumn(name, F.lit(0.0)).schema)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents with a score under ``threshold``, with their own columns."""
    return filtered(docs, lambda rows: with_scores(rows, labels).where(F.col("toxicity") < threshold))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; labels of held-out documents are never read."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = with_scores(docs, spark.read.parquet(f"{folder}/labels.parquet"), "score")
    return scored.select("doc_id", held_out(FOLDS).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
