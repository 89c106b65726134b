"""Language of a text by compression.

For each language a raw-content zstandard dictionary is made of sample texts.
A text is compressed with every dictionary; the language whose dictionary
leaves the fewest bytes is the prediction.  Case, digits and punctuation are
taken out before, since they say little about the language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticklens.llm.sampling import held_out
from ticklens.llm.words import NO_LETTERS, joined_words, split_words, text_slices

UNKNOWN = "und"
DICTIONARY_BYTES = 64 << 10
SAMPLE_DOCUMENTS = 200
MAX_LANGUAGES = 200
LEVEL = 6
PART_BYTES = 4096
#: Least difference, in bytes per kilobyte of text, between the best two languages.
MARGIN = 5.0
FOLDS = 4


def learn_dictionaries(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS,
                       dictionary_bytes: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """For each language, equal shares of up to ``sample_documents`` texts, ``dictionary_bytes`` in all.

    Held-out documents and those without lang or text are not used.  Of more
    than 200 languages the most frequent ones are learned.
    """
    usable = docs.where(~held_out(FOLDS) & F.col("lang").isNotNull() & (F.length("text") > 0))
    common = usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).select("lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang").join(F.broadcast(common), "lang").withColumn("n", F.row_number().over(order)) \
        .where(F.col("n") <= sample_documents)
    share = dictionary_bytes // sample_documents * 2
    texts = usable.join(F.broadcast(chosen.select("doc_id", "lang")), ["doc_id", "lang"]).select(
        "lang", F.substring("text", 1, share).alias("text")).orderBy("lang", F.xxhash64("text")).toPandas()
    return {lang: b"".join(letters_only(pa.array(own)))[-dictionary_bytes:] for lang, own in texts.groupby("lang")["text"]}


def letters_only(texts: pa.Array) -> list[bytes]:
    """The words of each text in lower case, each followed by a space."""
    words = joined_words(split_words(texts, NO_LETTERS, lower=True))
    cuts = np.append(words.start, len(words.data))[words.first].tolist()
    data = words.data.tobytes()
    return [data[a:b] for a, b in zip(cuts, cuts[1:])]


def compressed_sizes(texts: list[bytes], compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """Bytes that each text takes with each dictionary, the sum over parts of 4 KB.

    In longer parts a text would mostly be compressed by what it has said
    before, not by the dictionary.
    """
    sizes = np.zeros((len(texts), len(compressors)))
    for i, text in enumerate(texts):
        parts = [text[a:a + PART_BYTES] for a in range(0, len(text), PART_BYTES)]
        for k, compressor in enumerate(compressors):
            sizes[i, k] = sum([len(compressor.compress(part)) for part in parts])
    return sizes


def predict_batches(batches: Iterable[pa.RecordBatch], dictionaries: dict[str, bytes]) -> Iterator[pa.RecordBatch]:
    languages = np.array(sorted(dictionaries) or [UNKNOWN], object)
    compressors = []
    for lang in sorted(dictionaries):
        content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=LEVEL)
        compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False, write_dict_id=False))
    for batch in text_slices(batches):
        letters = pc.match_substring_regex(batch["text"], r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
        texts = letters_only(batch["text"])
        sizes = compressed_sizes(texts, compressors) if compressors else np.zeros((len(texts), 1))
        best = sizes.argmin(axis=1)
        lengths = np.array([len(t) for t in texts])
        least = np.sort(sizes, axis=1)
        gap = (least[:, 1] - least[:, 0] if sizes.shape[1] > 1 else lengths) * 1000 / np.maximum(lengths, 1)
        share = np.exp(np.maximum((least[:, :1] - sizes) / 4, -50))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(np.where(letters, languages[best], UNKNOWN), pa.string()),
             pa.array(np.where(letters, 1 / share.sum(axis=1), 0.0)), pa.array(letters & (gap >= MARGIN))],
            ["doc_id", "lang_pred", "score", "confident"])


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """Per document ``doc_id, lang_pred, score, confident``.

    ``confident`` is false where the margin to the second-best language is
    narrow: callers that would rather have no answer than a doubtful one reject
    those.  Texts that are null or have no letter are ``und`` with score 0; of
    languages that compress equally well the first by name is taken.
    """
    return docs.select("doc_id", "text").mapInArrow(partial(predict_batches, dictionaries=dictionaries),
                                                    "doc_id long, lang_pred string, score double, confident boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify_languages(docs, learn_dictionaries(docs))
    return found.select("doc_id", held_out(FOLDS).alias("held_out"), "lang_pred", "score", "confident")
