"""Token ids of whole texts for tokenizers that never join text across white space."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ticklens.llm.words import ragged, split_words, word_hashes

CACHED_WORDS = 2_000_000
BATCH_WORDS = 10_000


class WordEncoder:
    """Encodes each distinct word once and copies its ids to every place it stands.

    This gives the ids of the whole text only if the tokenizer drops white
    space and splits at it, as ``word_bpe_49k.json`` does.  With
    ``plain_specials`` the names of special tokens in a text are ordinary text.
    """

    def __init__(self, path: str, plain_specials: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_specials
        self.forget()

    def forget(self) -> None:
        self.known = np.empty(0, np.uint64)  # sorted hashes of words
        self.first, self.counts = np.empty(0, np.int64), np.empty(0, np.int64)  # where their ids are in self.ids
        self.ids = np.empty(0, np.uint32)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add words, sorted by hash, that are not known yet."""
        counts, ids = [], [self.ids]
        for at in range(0, len(words), BATCH_WORDS):
            own = [x.ids for x in self.tokenizer.encode_batch_fast(words[at:at + BATCH_WORDS], add_special_tokens=False)]
            counts += map(len, own)
            ids.append(np.fromiter((i for word in own for i in word), np.uint32))
        place, counts = np.searchsorted(self.known, hashes), np.array(counts, np.int64)
        self.first = np.insert(self.first, place, len(self.ids) + np.cumsum(counts) - counts)
        self.counts = np.insert(self.counts, place, counts)
        self.known = np.insert(self.known, place, hashes)
        self.ids = np.concatenate(ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the offset of each text's ids, plus the end."""
        words = split_words(texts)
        hashes, example, place = np.unique(word_hashes(words), return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WORDS:
            self.forget()
        new = ~np.isin(hashes, self.known, assume_unique=True)
        if new.any():
            data = words.data.tobytes()
            spans = zip(words.start[example[new]].tolist(), words.end[example[new]].tolist())
            self.learn(hashes[new], [data[a:b].decode() for a, b in spans])
        known = np.searchsorted(self.known, hashes)[place]
        total = np.concatenate([[0], np.cumsum(self.counts[known])])
        return self.ids[ragged(self.first[known], self.counts[known])], total[words.first]


@cache
def word_encoder(path: str, plain_specials: bool = False) -> WordEncoder:
    """The encoder of this Python worker, which keeps the words it knows from task to task."""
    return WordEncoder(path, plain_specials)
