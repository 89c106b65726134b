"""Words of whole texts as numpy arrays: spans, hashes and window hashes.

Texts arrive as Arrow string columns.  Their bytes are scanned once for all
documents of a slice, so cost per word is a few array operations and memory is
bounded by the slice, not by the partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

#: Bytes that separate words: ASCII space, tab, line feed to carriage return.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Every ASCII byte but letters.
NO_LETTERS = np.array([c < 0x80 and not chr(c).isalpha() for c in range(256)])
#: Every ASCII byte but digits and letters (texts are lower-cased before).
PUNCTUATION = np.array([c < 0x80 and not chr(c).isalnum() for c in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C13
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    """Words of ``len(first) - 1`` documents; document i has words first[i] to first[i + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def document(self) -> np.ndarray:
        """The document number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text, and one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column (null as empty) and the offset of each text, plus the end."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, separators: np.ndarray = SPACES, lower: bool = False) -> Words:
    """Maximal runs of bytes that are no separators; ``lower`` lower-cases A to Z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = np.concatenate([~separators[data], [False]])
    opens, closes = inside.copy(), np.zeros(len(inside), bool)
    opens[1:] &= ~inside[:-1]
    closes[1:] = inside[:-1] & ~inside[1:]
    opens[offsets] = inside[offsets]
    later = offsets[offsets > 0]
    closes[later] = inside[later - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    return Words(data, start, end, np.searchsorted(start, offsets))


def joined_words(words: Words) -> Words:
    """The same words in new bytes, each followed by one space."""
    sizes = words.end - words.start + 1
    data = np.append(words.data, np.uint8(0))[ragged(words.start, sizes)]
    end = np.cumsum(sizes) - 1
    data[end] = ord(" ")
    return Words(data, end - sizes + 1, end, words.first)


def _power(name: str, base: int, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n + n // 4, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[name] = have = np.multiply.accumulate(steps)
    return have[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running sums of all bytes, from which the hash of any stretch follows."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power("up", _BASE, len(data)), out=total[1:])
    return total


def word_hashes(words: Words, total: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every document and task.

    ``total`` are the ``byte_sums`` of the same bytes, for callers that hash more than once.
    """
    n = len(words.data)
    total = byte_sums(words.data) if total is None else total
    unscaled = total[words.end] - total[words.start]
    return mixed(unscaled * _power("down", pow(_BASE, -1, 2**64), n + 1)[words.start])


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes; shorter than the input by size - 1."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k:k + n]
    return mixed(out)


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indexes starts[i], starts[i] + 1, ... (counts[i] of them) for every i, in a row."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of n places lie in at least one of the half-open ranges."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(steps)[:n] > 0


def whole_groups(batches: Iterable[pa.RecordBatch], rows: int = 1) -> Iterator[tuple[np.ndarray, ...]]:
    """Columns of consecutive batches sorted by the first, cut only where its value changes.

    Small batches are joined until there are at least ``rows`` rows, as far as there are more.
    """
    held: list[tuple[np.ndarray, ...]] = []
    n = 0
    for batch in batches:
        columns = tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns)
        if not len(columns[0]):
            continue
        cut = int(np.searchsorted(columns[0], columns[0][-1], "left"))
        if n + cut >= rows and (cut or (held and held[-1][0][-1] != columns[0][0])):
            yield tuple(np.concatenate(c) for c in zip(*held, tuple(c[:cut] for c in columns)))
            held, n = [], 0
            columns = tuple(c[cut:] for c in columns)
        held.append(columns)
        n += len(columns[0])
    if held:
        yield tuple(np.concatenate(c) for c in zip(*held))
