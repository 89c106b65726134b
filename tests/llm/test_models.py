"""Models and token operators: exact round trips, exact counts and held-out accuracy."""

import math
import os
import random
import zlib
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import documents, lower, odd_texts, sentence, words
from ticklens.llm import language, language_model, packing, token_counts, toxicity
from ticklens.llm.words import whole_groups
from ticklens.session import work_root


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packing_is_whole_and_gapless(spark, tokenizer):
    texts = odd_texts()
    rows = packing.pack_documents(documents(spark, texts), tokenizer, length=256, group=8).toPandas()
    encoder, expected = Tokenizer.from_file(tokenizer), []
    for i, t in enumerate(texts):
        ids = encoder.encode(t or "", add_special_tokens=False).ids + [0]
        expected += [(i, a // 256, a, len(ids[a:a + 256]), zlib.crc32(np.array(ids[a:a + 256], "<u4").tobytes()))
                     for a in range(0, len(ids), 256)]
    assert sorted(rows.iloc[:, :5].itertuples(index=False, name=None)) == expected
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert (own.offset == own.length.cumsum() - own.length).all() and own.length.sum() <= 256


def test_packing_keeps_documents_without_id(spark, tokenizer):
    docs = spark.createDataFrame([(None, "one two"), (2**60 + 1, "one"), (None, "word " * 40)], "doc_id long, text string")
    rows = packing.pack_documents(docs.coalesce(1), tokenizer, length=16).collect()
    assert {r.doc_id for r in rows} == {None, 2**60 + 1}
    assert sum(r.doc_id is None for r in rows) > 2 and sum(r.doc_id is not None for r in rows) == 1


def test_best_fit_fills_bins():
    bins, offsets, used = packing.best_fit(np.array([5, 5, 4, 3, 2, 1]), 10)
    assert sorted(used) == [10, 10] and len(offsets) == len(bins) == 6


def test_token_counts_across_blocks(spark, tokenizer, tmp_path):
    np.array([1, 2, 9, 9, 3, 3, 3, 3, 3, 9, 4], "<u2").tofile(tmp_path / "a.bin")
    np.array([], "<u2").tofile(tmp_path / "b.bin")
    files = spark.createDataFrame([(str(tmp_path / n),) for n in ("a.bin", "b.bin")], "file string")
    for block in (1, 3, 100):
        found = token_counts.count_tokens(files, end=9, block=block).select("place", "start", "n_tokens")
        assert sorted(map(tuple, found.collect())) == [(0, 0, 2), (1, 3, 0), (2, 4, 5), (3, 10, 1)]


def test_language_model_counts_and_beats_single_words(spark):
    rng = random.Random(1)
    texts = odd_texts() + ["the " + " ".join(["kit", "kat"][k % 2] + str(rng.randrange(4)) for k in range(60)) for _ in range(40)]
    docs = documents(spark, texts)
    train = [t for i, t in enumerate(texts) if i % 5]
    model = language_model.train(docs.where(F.col("doc_id") % 5 != 0))
    counts = Counter(w for t in train for w in [*words(lower(t)), "\n"])
    total = sum(counts.values())
    rows = language_model.score_documents(docs, model).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = [*words(lower(texts[r.doc_id])), "\n"]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


@pytest.mark.parametrize("shared", [1, 1 << 23])
def test_language_model_learns_from_every_preceding_word(spark, monkeypatch, shared):
    monkeypatch.setattr(language_model, "SHARED", shared)
    rng = random.Random(7)
    # made-up words: each of 200 rare ones is always followed by its own partner
    texts = [" ".join(f"left{k} right{k}" for k in rng.choices(range(200), k=40)) for _ in range(60)]
    model = language_model.train(documents(spark, texts))
    asked = [f"left{k} right{k + other}" for other in (0, 1) for k in range(0, 200, 2)]
    scores = {r.doc_id: r.score for r in language_model.score_documents(documents(spark, asked), model).collect()}
    assert all(scores[i] > scores[i + 100] + 1 for i in range(100))
    words = model.words.agg(F.sum("share"), F.sum("n"), F.sum("strength")).first()
    # in every restaurant the probabilities of all words, and of one never seen, add up to one
    assert math.isclose(words[0] + model.unknown, 1, rel_tol=1e-9)
    own = model.pairs.agg(F.sum("own")).first()[0]
    assert math.isclose(own + words[2], words[1] + language_model.STRENGTH * model.n_words, rel_tol=1e-9)


def test_language_model_keeps_only_the_tables_it_reads(spark):
    folder = Path(urlparse(work_root(spark)).path)
    before = set(folder.iterdir())
    model = language_model.train(documents(spark, ["one two one two", "two one", "three"]))
    read = {Path(urlparse(file).path).parent for table in (model.words, model.pairs) for file in table.inputFiles()}
    assert set(folder.iterdir()) - before == read and len(read) == 2


def test_small_batches_are_joined_without_cutting_groups():
    keys = np.sort(np.random.default_rng(6).integers(0, 90, 1000))
    batches = [pa.RecordBatch.from_arrays([pa.array(keys[a:a + 7]), pa.array(np.arange(a, min(a + 7, 1000)))], ["key", "place"])
               for a in range(0, 1000, 7)]
    for rows in (1, 50, 300, 5000):
        groups = list(whole_groups(batches, rows))
        assert np.concatenate([places for _, places in groups]).tolist() == list(range(1000))
        assert all(a[-1] < b[0] for (a, _), (b, _) in zip(groups, groups[1:]))
        assert all(len(found) >= rows for found, _ in groups[:-1]) and len(groups) <= 1000 // rows + 1


def test_language_model_of_an_empty_corpus(spark):
    docs = documents(spark, []).limit(0)
    assert language_model.score_documents(docs, language_model.train(docs)).count() == 0


def test_languages(spark):
    rng = random.Random(2)
    sounds = {"xx": ["kala", "mura", "tavi", "sena"], "yy": ["blor", "gruk", "stem", "dwig"]}
    made = [(i, " ".join(rng.choice(sounds[lang]) + rng.choice(sounds[lang]) for _ in range(30)), lang)
            for i, lang in enumerate(["xx", "yy"] * 60)] + [(900, None, "xx"), (901, "123 !", "yy"), (902, "", None)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify_languages(docs, language.learn_dictionaries(docs)).collect()}
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (900, 901, 902))
    assert sum(found[i].lang_pred == lang for i, _, lang in made[:120]) >= 118
    assert {r.lang_pred for r in language.identify_languages(docs, {}).collect()} == {"und"}


def test_votes_overrule_wrong_labels():
    rng = np.random.default_rng(3)
    toxic = np.arange(600) % 5 == 0
    # six independent voters, each firing on two of three toxic texts and on one clean text in a thousand
    fired = np.where(toxic[:, None], rng.random((600, 6)) < 0.67, rng.random((600, 6)) < 0.001).astype(float)
    labels = toxic.astype(float)
    wrong = np.concatenate([np.flatnonzero(toxic & (fired.sum(axis=1) > 3))[:8], np.flatnonzero(~toxic & ~fired.any(axis=1))[:3]])
    labels[wrong] = 1 - labels[wrong]
    found = toxicity.posterior_labels(fired, labels)
    assert ((found > 0.5)[wrong[:8]]).all()
    assert ((found > 0.5) == toxic).mean() > 0.98
    # copies of one voter weigh no more than the voter
    copied = np.column_stack([fired[:, :1]] * 9 + [fired[:, 1:]])
    assert np.abs(toxicity.posterior_labels(copied, labels) - found).mean() < 0.02


def test_weak_votes_do_not_overrule_labels():
    rng = np.random.default_rng(8)
    labels = (np.arange(3000) % 10 == 0).astype(float)
    # two voters know a third of the toxic texts; forty more fire on any text at random
    known = rng.random((3000, 2)) < 0.2 * labels[:, None]
    for noise in (0, 40):
        fired = np.column_stack([known, rng.random((3000, noise)) < 0.01]).astype(float)
        found = toxicity.posterior_labels(fired, labels)
        assert ((found >= toxicity.THRESHOLD) == (labels > 0)).mean() > 0.999


def test_toxicity_learns_unknown_words_and_leaves_clean_texts(spark):
    rng = random.Random(4)
    # "zorgle" stands for an insult that no lexicon has
    texts = [sentence(rng, 40) + (f" zorgle{rng.choice('abc')} " if i % 4 == 0 else " ") + sentence(rng, 20) for i in range(240)]
    docs = documents(spark, [*texts, None, "", "you idiot moron"])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)], "doc_id long, toxic int")
    scores = {r.doc_id: r.s for r in toxicity.with_scores(docs, labels, "s").collect()}
    assert all((scores[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(240))
    assert scores[240] == scores[241] < toxicity.THRESHOLD < scores[242]
    assert toxicity.drop_toxic(docs, labels.limit(0)).columns == docs.columns


def test_toxicity_learns_words_that_begin_like_clean_ones(spark):
    rng = random.Random(5)
    # made-up words: all begin alike, and only the ending tells the insult, which one in thirty clean texts quotes
    texts = [f"{sentence(rng, 40)} verlich{'zorg' if i % 4 == 0 or i % 30 == 1 else rng.choice(['ung', 'keit', 'heit'])}" for i in range(480)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(480)], "doc_id long, toxic int")
    scores = {r.doc_id: r.s for r in toxicity.with_scores(documents(spark, texts), labels, "s").collect()}
    assert all((scores[i] >= toxicity.THRESHOLD) == texts[i].endswith("zorg") for i in range(480))
