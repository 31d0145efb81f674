"""Ranked search against scores worked out document by document, on texts made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np

from tidystar.llm.ball_tree import BallTree, SparseRows
from tidystar.llm.ranked_search import rank_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return WORD.findall(lower)


def scores(docs, item):
    """(doc_id, score) of every document with a score above 0, best first."""
    held = [(i, Counter(words(text)), len(words(text))) for i, text in docs]
    total = sum(1 for _, _, n in held if n)
    length = sum(n for _, _, n in held)
    result = []
    for i, tf, n in held:
        score = 0
        for term in words(item):
            df = sum(1 for _, c, _ in held if term in c)
            if tf[term]:
                w = math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1)))
                m = 75 + (25 * n * total) // length
                score += w * ((10 ** 9 * tf[term]) // (1000 * tf[term] + 12 * m))
        if score > 0:
            result.append((i, score))
    return sorted(result, key=lambda r: (-r[1], r[0]))


def test_ranking_equals_scores_of_all_documents(spark):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "é", "straße", "日本"]

    def text(n):
        return " ".join(draw.choice(vocabulary[:draw.choice([5, 64])]) for _ in range(n))

    docs = [(i, text(draw.randint(1, 40))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "..."), (403, docs[7][1]), (404, text(30_000)),
             (405, "W1, W1; É! don't")]
    items = [(1, "w1 w2 w2 É"), (2, "nowhere"), (3, None), (4, docs[7][1]), (5, "W50-w51 日本"),
             (5, "W50-w51 日本")]
    result = rank_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame(items, "item_id long, text string"),
                            size=7, items_per_pass=2).collect()
    for item_id, item in dict(items).items():
        found = sorted((r.rank, r.doc_id, r.score) for r in result if r.item_id == item_id)
        wanted = scores(docs, item)[:7]
        assert found == [(k, *row) for k, row in enumerate(wanted, 1)], item


def test_no_documents_or_items(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs, items).count() == 0
    assert rank_documents(spark.createDataFrame([(1, "a")], docs.schema), items.limit(0)).count() == 0


def test_tree_skips_subtrees_and_stays_exact():
    draw = np.random.default_rng(1)
    groups = draw.integers(0, 20, 2000)          # rows of a group share their ten terms
    terms = (groups[:, None] * 10 + np.arange(10)).ravel()
    weights = draw.integers(1, 5, len(terms)) * np.where(np.repeat(groups, 10) == 3, 20, 1)
    rows = SparseRows(terms, weights, np.arange(0, len(terms) + 1, 10))
    tree = BallTree(rows, 200)
    query = np.zeros(200, np.int64)
    query[30:40] = 7
    opened = []
    members = tree.members
    tree.members = [m if m is None else (m[0], Counted(m[1], opened)) for m in members]
    keep = []
    tree.search(query, tree.bounds(query[None].astype(float))[0], keep, 5, np.arange(2000))
    assert sorted((s for s, _ in keep), reverse=True) == sorted(rows.dot(query), reverse=True)[:5]
    assert len(opened) < sum(m is not None for m in members) / 2


class Counted:
    """Rows that note when they are scored."""

    def __init__(self, rows, opened):
        self.rows, self.opened = rows, opened

    def dot(self, vector):
        self.opened.append(1)
        return self.rows.dot(vector)
