"""Ranked search against the score of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pricegap.llm import ranked_search
from pricegap.llm.ranked_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS, ITEMS = "doc_id bigint, text string, score string, rank int", "item_id bigint, text string, doc_id string"


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def expected(docs, items, k):
    held = [(doc_id, terms(text)) for doc_id, text in docs]
    sizes = [c.total() for _, c in held if c]
    n_docs, n_terms, df = len(sizes), sum(sizes), Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        ranked = []
        for doc_id, found in held:
            length = 25 + 75 * found.total() * n_docs // n_terms
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * found[t] // (1000 * found[t] + 8 * length))
                        for t, n in terms(text).items() if t in found)
            if score > 0:
                ranked.append((-score, doc_id is None, doc_id))
        out += [(item, i, doc_id, -score) for i, (score, _, doc_id) in enumerate(sorted(ranked)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(9)
    words = [f"w{i}" for i in range(40)] + ["É", "é", "Big", "b_c", "\U0001F600"]
    docs = [(i, " ".join(draw.choices(words, range(45, 0, -1), k=draw.randint(0, 90)))) for i in range(400)]
    # Copies tie; one text is very long, and some have no terms.
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(500, "w3 " * 20_000), (501, None), (502, ""), (503, " -- ")]
    items = [(i, " ".join(draw.choices(words, k=9))) for i in range(25)]
    return docs, items + [(90, docs[7][1]), (91, None), (92, "unknown"), (93, "w1 w1 BIG")]


@pytest.mark.parametrize("k, cells, queries", [(10, 1 << 24, 1000), (3, 2000, 1000), (10, 4000, 8)])
def test_ranks_match_the_scores_of_all_documents(spark, tables, monkeypatch, k, cells, queries):
    """Also with small blocks of documents, and with several passes of few queries."""
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    monkeypatch.setattr(ranked_search, "QUERIES", queries)
    docs, items = tables
    got = search_documents(spark.createDataFrame([(*d, "clash", 0) for d in docs], DOCS).repartition(3),
                           spark.createDataFrame([(*i, "clash") for i in items + items[:2]], ITEMS), k)
    assert sorted(map(tuple, got.collect())) == expected(docs, items, k)


def test_most_documents_are_never_scored(tables):
    """Reading ends early where one document is far better than the others."""
    n = 5000
    impact = np.concatenate([np.arange(n, 0, -1) ** 2, np.arange(n, 0, -1) ** 2])
    block = ranked_search.Block(np.arange(n), np.tile(np.arange(n), 2), np.repeat([0, 1], n), impact, 2)
    scored = []
    block.ids = type("Ids", (), {"__len__": lambda s: n, "__getitem__": lambda s, i: scored.append(len(i)) or i})()
    scores, ids = block.search(np.array([0, 1]), np.array([1, 1]), 5, (np.empty(0, int),) * 2)
    assert ids.tolist() == [0, 1, 2, 3, 4] and sum(scored) == ranked_search.DEPTH


def test_rows_without_doc_id_lose_ties_and_empty_tables_have_no_results(spark):
    docs = spark.createDataFrame([(None, "a b", "", 0), (5, "a b", "", 0), (5, "a b", "", 0), (6, "c", "", 0)], DOCS)
    items = spark.createDataFrame([(1, "a", "")], ITEMS)
    assert [r["doc_id"] for r in search_documents(docs, items).orderBy("rank").collect()] == [5, 5, None]
    assert search_documents(docs.limit(0), items).isEmpty() and search_documents(docs, items.limit(0)).isEmpty()
