"""Operators that find copies, near copies, repeated passages and benchmark leaks, against brute force."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import documents, lower, odd_texts, sentence, words
from ticklens.llm import components, decontamination, exact_dedup, line_dedup, passage_dedup, simhash


def test_decontamination(spark):
    texts = odd_texts()
    items = [("a", texts[9]), ("b", "one"), ("c", None), ("d", "..."), ("e", texts[5][:150]), ("a", texts[9]), (None, texts[20])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = {}
    for name, text in items:
        w = split(text)
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).update({name} - {None})
    for block_words in (1_000_000, 10):
        found = decontamination.with_matches(documents(spark, texts), benchmark, block_words=block_words).collect()
        assert len(found) == len(texts)
        for row in found:
            w, hit, names = split(row.text), set(), set()
            for n in {len(k) for k in windows}:
                for i in range(len(w) - n + 1):
                    if (own := windows.get(tuple(w[i:i + n]))) is not None:
                        hit |= set(range(i, i + n))
                        names |= own
            match = row[decontamination.MATCH]
            assert (match.n_words, match.n_hit, match.item_ids) == (len(w), len(hit), sorted(names))
            assert hit == {i for a, b in zip(match.hit_from, match.hit_to) for i in range(a, b)}
    clean = decontamination.decontaminate(documents(spark, texts), benchmark)
    assert clean.columns == documents(spark, texts).columns and 0 < clean.count() < len(texts)
    assert decontamination.decontaminate(documents(spark, texts), benchmark.limit(0)).count() == len(texts)


def test_a_document_that_quotes_many_items_with_a_shared_passage():
    rng = random.Random(1)
    # 4,000 made-up items begin with the same 13 words, and one document quotes them all
    items = [f"{sentence(random.Random(0), 13)} {sentence(rng, 4)} {i}" for i in range(4000)]
    tests = decontamination.suffixes([str(i) for i in range(4000)], items, 10)
    first, document, start, test, longest = decontamination.find(pa.array([" ".join(items), "none"]), tests, 10)
    assert len(start) == 4000 * 9 and set(document) == {0} and longest.max() == 18
    assert sorted(np.diff(tests.first)[:])[-4:] == [4000] * 4


@pytest.mark.parametrize("key", [F.xxhash64, lambda text: F.xxhash64(text) % 3])
def test_exact_copies_also_when_hashes_collide(spark, key):
    texts = odd_texts()
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    expected = sorted((i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g)
    assert sorted(map(tuple, exact_dedup.copy_groups(documents(spark, texts), 2, key).collect())) == expected


def test_exact_dedup_keeps_columns_and_takes_no_rows(spark):
    docs = documents(spark, odd_texts())
    assert exact_dedup.drop_copies(docs).columns == docs.columns
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("drop", [exact_dedup.drop_copies, simhash.drop_near_duplicates])
def test_one_row_of_each_text_stays_whatever_its_id(spark, drop):
    a, b, c, d = (sentence(random.Random(seed), 80) for seed in range(4))
    rows = [(1, a), (1, b), (2, a), (3, c), (3, c), (None, c), (None, d), (None, d)]
    left = drop(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in left) == sorted([a, b, c, d])
    assert {r.text: r.doc_id for r in left} == {a: 2 if drop is exact_dedup.drop_copies else 1, b: 1, c: 3, d: None}


def test_directory_splits_only_overfull_buckets(spark):
    directory = exact_dedup.split_directory(np.array([9, 9, 1, 1, 0, 0, 1, 1]), 10)
    assert len(set(directory[:2])) == 2 and len(set(directory[4:])) == 1


def test_near_duplicates(spark):
    texts = odd_texts()
    marks = []
    for t in texts:
        w = words(lower(t))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 4]).encode(), 42) for i in range(max(1, len(w) - 3))] if w else []
        marks.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (marks[i] ^ marks[j]).bit_count() <= 4) for i in range(len(texts))]
    found = sorted(map(tuple, simhash.near_duplicate_groups(documents(spark, texts)).collect()))
    assert found == [(i, f"{marks[i]:016x}", group[i]) for i in range(len(texts))]
    left = simhash.drop_near_duplicates(documents(spark, texts))
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(group)) and "slot" in left.columns
    assert simhash.near_duplicate_groups(documents(spark, []).limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 9)] + [(5, 5), (3, 2)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(edges, "x long, y long")).collect()))
    assert found == {i: 0 for i in range(21)} | {100 + i: 100 for i in range(9)}


def test_repeated_passages(spark):
    texts = odd_texts()
    seen, expected = {}, []
    for i, t in enumerate(texts):
        w, gone = words(t), set()
        for k in range(len(w) - 12):
            if seen.setdefault(tuple(w[k:k + 13]), i) < i:
                gone |= set(range(k, k + 13))
        expected.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    assert sorted(map(tuple, passage_dedup.drop_repeated_passages(documents(spark, texts)).collect())) == expected
    assert passage_dedup.drop_repeated_passages(documents(spark, texts).limit(0)).count() == 0


def plain_line_dedup(texts):
    """Every run of lines looked up among all earlier places."""
    def runs(lines):
        for i in range(len(lines)):
            for n in (1, 2, 3):
                if i + n <= len(lines) and (n == 3 or sum(min(len(x), 40) for x in lines[i:i + n]) >= 40):
                    yield i, tuple(lines[i:i + n])
                    break

    first, out = {}, []
    for doc, text in enumerate(texts):
        lines, gone = [] if text is None else text.split("\n"), set()
        for i, run in runs(lines):
            where = first.setdefault(run, (doc, i))
            if where[0] < doc or i >= where[1] + len(run):
                gone |= set(range(i, i + len(run)))
        out.append((doc, len(lines), len(gone), None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone)))
    return out


def test_repeated_lines(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\nd\ny", "a\nb", None, "", "q\nq\nq\nq\nq\nq\nq", "b\nc\nd\na\nb\nc\n"]
    found = sorted(map(tuple, line_dedup.drop_repeated_lines(documents(spark, texts)).collect()))
    assert found == plain_line_dedup(texts) == [
        (0, 4, 0, "a\nb\nc\nd"), (1, 6, 4, "x\ny"), (2, 2, 0, "a\nb"), (3, 0, 0, None), (4, 1, 0, ""), (5, 7, 4, "q\nq\nq"), (6, 7, 6, "")]


def test_repeated_lines_of_all_lengths(spark):
    rng = random.Random(9)
    pool = ["", "", "a", "b", "short line", "twenty characters ok", "x" * 40, *[sentence(rng, n) for n in (3, 5, 8, 12, 20)]]
    texts = ["\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 12))) for _ in range(60)] + ["\n".join(["x" * 50] * 4)]
    assert sorted(map(tuple, line_dedup.drop_repeated_lines(documents(spark, texts)).collect())) == plain_line_dedup(texts)
    docs = documents(spark, texts)
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0
    repeated = line_dedup.drop_repeated_lines(docs.withColumn("doc_id", F.lit(None).cast("long")))
    assert sorted(r.text for r in repeated.collect()) == sorted(texts)
