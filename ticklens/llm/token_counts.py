"""Token counts of documents in flat token files that have no index.

A file is a row of 16-bit ids in which an end-of-document id closes each
document.  Tasks search blocks of any file for that id; a prefix scan over the
blocks of each file tells where the document open at a block's start began.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticklens.llm.tables import written
from ticklens.llm.tokens import word_encoder
from ticklens.llm.words import text_slices
from ticklens.session import new_work_path

#: <|endoftext|> of word_bpe_49k.json.
END = 49407
BLOCK_TOKENS = 1 << 20


def write_tokens(batches: Iterable[pa.RecordBatch], folder: str, tokenizer: str, end: int) -> Iterator[pa.RecordBatch]:
    """Append the documents of one task to a file of its own; rows ``doc_id, file, place``.

    A task that runs twice writes two files; only the one whose rows are kept is read.
    """
    encoder, place = word_encoder(tokenizer, plain_specials=True), 0
    context = TaskContext.get()
    file = f"{folder}/tokens-{context.partitionId():05d}-{context.taskAttemptId()}.bin"
    system, path = FileSystem.from_uri(file)
    system.create_dir(path.rsplit("/", 1)[0])
    with system.open_output_stream(path) as out:
        for batch in text_slices(batches):
            ids, first = encoder.encode(batch["text"])
            out.write(np.insert(ids, first[1:], end).astype("<u2").tobytes())
            places = np.arange(place, place := place + batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([file] * batch.num_rows), pa.array(places)],
                                             ["doc_id", "file", "place"])


def list_blocks(frames: Iterable[pd.DataFrame], block: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for file in frame["file"]:
            system, path = FileSystem.from_uri(file)
            size = system.get_file_info(path).size // 2
            starts = np.arange(0, size, block)
            yield pd.DataFrame({"file": file, "start": starts, "stop": np.minimum(starts + block, size), "size": size})


def find_ends(frames: Iterable[pd.DataFrame], end: int) -> Iterator[pd.DataFrame]:
    """The position after each document's last id, in file order; a file's unfinished document ends with the file."""
    for frame in frames:
        found = []
        for file, start, stop, size in frame.itertuples(index=False):
            system, path = FileSystem.from_uri(file)
            with system.open_input_file(path) as source:
                ids = np.frombuffer(source.read_at(2 * (stop - start), 2 * start), "<u2")
            ends = np.flatnonzero(ids == end) + start
            found.append(np.append(ends, size) if stop == size and ids[-1] != end else ends)
        yield frame[["file", "start"]].assign(ends=found)


def count_tokens(files: DataFrame, end: int = END, block: int = BLOCK_TOKENS) -> DataFrame:
    """Per document of the files named in ``file``: ``file, place, start, n_tokens``.

    ``place`` counts a file's documents from 0, ``start`` is the position of the
    first id, and the closing id is not counted.  Empty files have no document.
    """
    blocks = files.select("file").distinct().mapInPandas(partial(list_blocks, block=block),
                                                         "file string, start long, stop long, size long")
    # the ends are read again after the scan over blocks
    ends = written(blocks.repartition("file", "start").mapInPandas(partial(find_ends, end=end),
                                                                   "file string, start long, ends array<long>"), "ends")
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("file", "start", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last")).select(
        "file", "start", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
        (F.coalesce(F.last("last", ignorenulls=True).over(before), F.lit(-1)) + 1).alias("opened"))
    found = ends.join(carried, ["file", "start"]).select("file", "n_before", "opened", "ends", F.posexplode("ends").alias("i", "stop"))
    began = F.when(F.col("i") == 0, F.col("opened")).otherwise(F.get("ends", F.col("i") - 1) + 1)
    return found.select("file", (F.col("n_before") + F.col("i")).alias("place"), began.alias("start"),
                        (F.col("stop") - began).alias("n_tokens"))


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Tokenise all documents into flat files and count each one's tokens there: ``doc_id, n_tokens, file, start``."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    places = written(docs.mapInArrow(partial(write_tokens, folder=new_work_path(spark, "tokens"), tokenizer=tokenizer, end=END),
                                     "doc_id long, file string, place long"), "places")
    return places.join(count_tokens(places), ["file", "place"]).select("doc_id", "n_tokens", "file", "start")
