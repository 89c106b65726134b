"""Small corpora for tests; all texts are made up."""

import random
import re

SCHEMA = "doc_id long, text string, bits long, slot string, word string, benchmark_match string, toxicity double"
WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "Re", "sé", "no") for b in ("ran", "vel", "dix", "p", "ßo", "m")]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, texts):
    """Documents 0, 1, ... with further columns named like those that operators use themselves."""
    return spark.createDataFrame([(i, t, i, "x", None, "y", 2.0) for i, t in enumerate(texts)], SCHEMA)


def odd_texts(seed: int = 3) -> list:
    """Nulls, empty and blank texts, copies, near copies, shared passages and one long text."""
    rng = random.Random(seed)
    passage, base = sentence(rng, 30), sentence(rng, 200)
    texts = [None, "", " \t\n", "!!!", "one", base, base, base + " end", base.replace(" ", "\n", 1), passage]
    texts += [f"{sentence(rng, 20)} {passage}\n{sentence(rng, rng.randrange(40))}" for _ in range(8)]
    texts += [sentence(rng, rng.randrange(1, 60)) for _ in range(10)]
    return [*texts, sentence(rng, 5000), None, "one"]


def lower(text) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text) -> list:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
