"""Collocations against a plain count of every phrase, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tidystar.llm import collocations as module
from tidystar.llm.collocations import collocations
from tidystar.llm.phrase_trie import PhraseTrie


def expected(docs, min_count, top):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i:i + size])] += 1
    rows = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in frequent.items():
            if any(b >= a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                   for q, b in frequent.items() if len(q) > len(p)):
                continue
            score, _, l, r = min((1000 * a * n[lang] // (found[p[:k]] * found[p[k:]]), k,
                                  found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            rows.append((lang, rank, p.decode(), -a, l, r, n[lang], -score))
    return sorted(rows)


def made_up_docs():
    draw = random.Random(4)
    fixed = ["new york city hall", "machine learning", "Ça va bien", "a b c d e f"]
    docs = []
    for i in range(300):
        parts = [draw.choice(fixed + ["x", "y", "z", "A", "é"]) for _ in range(draw.randint(0, 60))]
        text = "".join(p + draw.choice([" ", " ", " ", "\t ", ", ", ".\n", "\v"]) for p in parts)
        docs.append((draw.choice(["en", "fr", None, "und"]), text))
    return docs + [("en", None), ("en", ""), ("en", " ,. "), ("zz", "one"),
                   ("en", "new york city hall " * 5000)]


def test_equals_plain_count(spark, monkeypatch):
    docs = made_up_docs()
    table = spark.createDataFrame([(*row, 1) for row in docs], "lang string, text string, n int")
    wanted = expected(docs, 20, 30)
    assert sorted(map(tuple, collocations(table, min_count=20, top=30).collect())) == wanted
    monkeypatch.setattr(module, "SHARD_ENTRIES", 25)     # many small dictionaries and tries
    assert sorted(map(tuple, collocations(table, min_count=20, top=30).collect())) == wanted


def test_nothing_frequent(spark):
    table = spark.createDataFrame([("en", "a b")], "lang string, text string")
    assert collocations(table).count() == 0
    assert collocations(table.limit(0)).count() == 0


def test_trie_finds_all_phrases():
    draw = np.random.default_rng(3)
    phrases = np.unique(draw.integers(1, 40, (3000, 3)) ** 2, axis=0)
    trie = PhraseTrie(phrases, 1600)
    stream = draw.integers(0, 40, 20_000) ** 2
    number = {tuple(p): i for i, p in enumerate(phrases.tolist())}
    wanted = [(i, number[key]) for i in range(len(stream) - 2)
              if (key := tuple(stream[i:i + 3].tolist())) in number]
    positions, found = trie.find(stream)
    assert list(zip(positions.tolist(), found.tolist())) == wanted


def test_each_length_is_counted_in_one_pass(spark, monkeypatch):
    """The passes over the texts depend on the phrase length alone, not on the number of phrases."""
    passes = []
    count = module._count_phrases
    monkeypatch.setattr(module, "_count_phrases",
                        lambda size, shorter: passes.append(size) or count(size, shorter))
    monkeypatch.setattr(module, "SHARD_ENTRIES", 5)
    table = spark.createDataFrame(made_up_docs(), "lang string, text string")
    phrases, _ = module.frequent_phrases(table, min_count=20)
    assert phrases.filter("size > 1").count() > 5
    assert passes == [2, 3, 4, 5]
