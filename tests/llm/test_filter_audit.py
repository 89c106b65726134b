"""Filters in every order, against a count document by document."""

import random
import re
from itertools import permutations

import pytest

from tests.llm.corpus import odd_texts, sentence, words
from ticklens.llm import filter_audit as A


def corpus():
    """Odd texts and some that fail single filters, in two languages and none; all made up."""
    rng = random.Random(12)
    various = " ".join(f"word{i}" for i in range(120))
    texts = odd_texts() + [various, various + " $", various, "X" * 400 + various, various + " $", *[f"{various} {i % 3}" for i in range(9)]]
    texts += [sentence(rng, 150) for _ in range(5)]
    rows = [(i, t, ["en", None, "de"][i % 3], "x") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, len(texts), 2)] + [(3, None, None), (4, 1, None)]
    return rows, labels


def failures(rows):
    first = {}
    for i, t, *_ in rows:
        first[t or ""] = min(i, first.get(t or "", i))
    for i, t, lang, _ in rows:
        t = t or ""
        w = words(t)
        checks = (len(w) < 100, 100 * len(set(w)) < 80 * len(w), 100 * len(re.findall("[A-Z]", t)) > 10 * len(t), re.search(r"[#$%&*|]", t),
                  first[t] < i)
        yield i, lang or "", "".join(c for c, failed in zip("ABCDE", checks) if failed)


@pytest.mark.parametrize("trie_bytes", [1, 2000, A.TRIE_BYTES])
def test_failed_filters(spark, trie_bytes):
    rows, _ = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, prefix string").repartition(3)
    assert sorted(map(tuple, A.failed_filters(docs, trie_bytes).drop("n").collect())) == sorted(failures(rows))


def test_all_orders(spark):
    rows, labels = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality string")
    found = A.audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    good, toxic = {i for i, q, _ in labels if q}, {i for i, _, t in labels if t}
    expected, shapley = {}, {}
    for order in map("".join, permutations("ABCDE")):
        for part in ("en", "", "de"):
            left = own = [(i, f) for i, lang, f in failures(rows) if lang == part]
            for step, letter in enumerate(order, 1):
                gone = [i for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                expected[part, order, step] = (len(left), len(gone), sum(letter in f for _, f in own) - len(gone),
                                               sum(f == letter for _, f in own), len(good & {*gone}), len(toxic & {*gone}))
                shapley[part, letter] = shapley.get((part, letter), 0) + len(gone)
    assert len(found) == len(expected) == 1800
    for r in found:
        assert (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) == expected[r.part, r.filter_order, r.step]
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a")] * 5 + [(2, "a")] * 3 + [(None, "a")] * 2 + [(None, None)]
    found = A.failed_filters(spark.createDataFrame([(*r, None) for r in rows], "doc_id long, text string, lang string").repartition(4))
    totals = {}
    for r in found.collect():
        totals[r.doc_id, r.fails] = totals.get((r.doc_id, r.fails), 0) + r.n
    assert totals == {(1, "A"): 5, (2, "AE"): 3, (None, "A"): 3}


def test_an_empty_corpus(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert A.audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
