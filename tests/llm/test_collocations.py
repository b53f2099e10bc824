"""Phrase mining against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pricegap.llm import collocations
from pricegap.llm.collocations import mine_collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, lang string, n bigint, score string"


def expected(rows, least, best=2000):
    found, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                found[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in found.items():
        often = {p: a for p, a in counts.items() if a >= least and len(p) > 1}
        longer = defaultdict(int)
        for phrase, a in often.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    longer[phrase[i:i + size]] = max(longer[phrase[i:i + size]], a)
        ranked = []
        for phrase, a in often.items():
            if 100 * longer[phrase] < 80 * a:
                score, cut = min((2_000_000 * a // (counts[phrase[:k]] + counts[phrase[k:]]), k)
                                 for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:cut]], counts[phrase[cut:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:best], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    words = ["The", "of", "é", "a\x01b", "Éa", "new", "york", "city", "x*", " "]
    texts = [" ".join(draw.choices(words, range(10, 0, -1), k=60)) + draw.choice([".", "\n", "\t"]) +
             "new York city hall" * draw.randint(0, 3) for _ in range(150)]
    texts += [None, "", " \t\n.,", "one", "deep " * 3000, texts[0], texts[0]]
    return [(i, t, ["en", "fr", None][i % 3], None, "clash") for i, t in enumerate(texts)]


@pytest.mark.parametrize("least, best", [(30, 2000), (8, 7)])
def test_phrases_match_a_plain_count(spark, rows, least, best):
    got = mine_collocations(spark.createDataFrame(rows, SCHEMA), least, best)
    assert sorted(map(tuple, got.collect())) == expected(rows, least, best)


def test_phrases_outside_the_sample_are_found(spark, rows, monkeypatch):
    """A sample that proposes almost nothing leaves the rest to the second pass."""
    monkeypatch.setattr(collocations, "SLACK", 0.05)
    got = mine_collocations(spark.createDataFrame(rows, SCHEMA), 10)
    assert sorted(map(tuple, got.collect())) == expected(rows, 10)


def test_a_full_filter_changes_nothing(spark, rows, monkeypatch):
    """If every phrase seems proposed, all are counted, exactly."""
    monkeypatch.setattr(collocations, "collect_bits", lambda _: np.full(collocations.BITS // 64, 2 ** 64 - 1, np.uint64))
    got = mine_collocations(spark.createDataFrame(rows, SCHEMA), 20)
    assert sorted(map(tuple, got.collect())) == expected(rows, 20)


def test_a_shared_bit_hides_no_longer_phrase():
    """"a" was not proposed, but "a b" shares its bit with a phrase that was."""
    words, key = collocations.words_of([b"a b c"]), {}
    for size, start, keys, *_ in collocations.phrases_of("en", words, 3):
        key |= {b" ".join(words[i:i + size]): int(k) % collocations.BITS for i, k in zip(start, keys)}
    counted = np.zeros(collocations.BITS // 64, np.uint64)
    for phrase in (b"b", b"c", b"b c", b"a b"):
        counted[key[phrase] // 64] |= np.uint64(1 << key[phrase] % 64)
    proposed = counted.copy()
    proposed[key[b"a"] // 64] |= np.uint64(1 << key[b"a"] % 64)
    new = {b" ".join(words[i:i + size]) for size, start, _, _, new in
           collocations.phrases_of("en", words, 3, proposed, counted) for i in start[new]}
    assert new == {b"a b", b"a b c"}


def test_no_documents(spark):
    assert mine_collocations(spark.createDataFrame([], SCHEMA)).isEmpty()
