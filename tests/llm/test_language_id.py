"""Language identification: smoothing by its textbook formula, and accuracy on unseen texts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricegap.llm import language_id
from pricegap.llm.language_id import Models, encode, identify_languages, sequences

# Made-up languages, each with its own syllables.
SYLLABLES = {"aa": ["ka", "lo", "mi", "ren"], "bb": ["tsch", "ung", "ei", "mi"], "cc": ["ção", "ré", "lo", "ê"]}
SCHEMA = "doc_id bigint, text string, lang string, score string"


def write(lang, draw, words):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words)) + "."


def test_texts_become_letters_and_single_spaces():
    codes, start, letters = encode(["A1 -b", "", "É!", "\U0001F600́"])
    assert "".join(map(chr, codes[:start[1]])) == " a b "
    assert start.tolist() == [0, 5, 6, 9] and letters.tolist() == [True, False, True, False]


def plain_models(texts, letters):
    """Interpolated Kneser-Ney with dictionaries, one language; ``letters`` counts those of all languages."""
    counts = {4: Counter(t[i:i + 4] for t in texts for i in range(len(t) - 3))}
    for size in (3, 2, 1):
        counts[size] = Counter(g[1:] for g in counts[size + 1])

    def p(gram):
        if not gram:
            return 1 / (letters + 1)
        level = counts[len(gram)]
        once, twice = (sum(n == k for n in level.values()) for k in (1, 2))
        cut = once / (once + 2 * twice) if once else 0.5
        after = [n for g, n in level.items() if g[:-1] == gram[:-1]]
        if not after:
            return p(gram[1:])
        return max(level[gram] - cut, 0) / sum(after) + cut * len(after) / sum(after) * p(gram[1:])
    return p


def test_probabilities_follow_kneser_ney_and_sum_to_one():
    draw = random.Random(1)
    texts = {lang: [write(lang, draw, 40) for _ in range(3)] for lang in SYLLABLES}
    rows = defaultdict(int)
    plain = {}
    letters = len(set("".join(sum(texts.values(), [])).lower()) - {"."})
    for i, (lang, own) in enumerate(texts.items()):
        codes, start, _ = encode(own)
        keys, reach = sequences(codes, start)
        for key in keys[reach == 4]:
            rows[i, int(key)] += 1
        plain[lang] = plain_models(["".join(map(chr, part)) for part in np.split(codes, start[1:])], letters)
    models = Models(list(texts), np.array([i for i, _ in rows]), np.array([k for _, k in rows], np.uint64),
                    np.array(list(rows.values())))
    asked = ["kalo", "tsch", "lo m", "zzzz", "kzka", "ção ", "你a"]
    codes, start, _ = encode(asked)
    keys, reach = sequences(codes, start)
    text = "".join(map(chr, codes))
    for bits, at, held in zip(models.bits(keys, reach), range(len(codes)), reach):
        wanted = [-np.log2(plain[lang](text[at + 1 - held:at + 1])) for lang in texts]
        assert bits == pytest.approx(wanted, abs=1e-3)
    alphabet = sorted({g for key in keys for g in [int(key) & 0xFFFF]} | {int(k) & 0xFFFF for _, k in rows})
    context = encode(["kal"])[0][1:4]
    key = sum(int(c) << 16 * (3 - i) for i, c in enumerate(context))
    known = [a for a in alphabet if models.tables[1].find(np.array([a], np.uint64))[0] >= 0]
    all_bits = models.bits(np.array([key | a for a in known], np.uint64), np.full(len(known), 4))
    total = (2.0 ** -all_bits).sum(0)  # without the share that characters never seen keep
    assert (total < 1 + 1e-5).all() and (total > 0.9).all()


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(2)
    rows = [(i, write(lang, draw, draw.randint(5, 60)), lang, "clash")
            for i, lang in enumerate(draw.choices(list(SYLLABLES), [8, 1, 3], k=600))]
    odd = [(700, None, "aa"), (701, "", "bb"), (702, "12 34 !", "cc"), (703, write("bb", draw, 30), None),
           (704, write("cc", draw, 100_000), "cc"), (705, "我们在这里 你好 吗", None), (705, "我们在这里 你好 吗", None)]
    return spark.createDataFrame(rows + [(*r, "clash") for r in odd], SCHEMA).repartition(4)


def test_unseen_texts_are_recognised(docs):
    held_out = F.col("doc_id") % 3 == 0
    found = identify_languages(docs, ~held_out).select("document.doc_id", "document.lang", "lang_pred", "score", "accepted")
    rows = {r["doc_id"]: r for r in found.collect()}
    unseen = [r for r in rows.values() if r["doc_id"] % 3 == 0 and r["doc_id"] < 700]
    assert sum(r["lang"] == r["lang_pred"] for r in unseen) >= 0.99 * len(unseen)
    assert sum(r["accepted"] for r in unseen) >= 0.95 * len(unseen)
    assert all((rows[i]["lang_pred"], rows[i]["score"], rows[i]["accepted"]) == ("und", 0, False) for i in (700, 701, 702))
    assert rows[703]["lang_pred"] == "bb" and rows[704]["lang_pred"] == "cc"
    assert rows[705]["lang_pred"] in SYLLABLES and not rows[705]["accepted"]
    assert found.count() == docs.count()


def test_tables_find_exactly_their_keys():
    draw = np.random.default_rng(4)
    for n in (1, 2, 77, 5000):
        keys = np.unique(draw.integers(0, 2 ** 63, n).astype(np.uint64))
        table = language_id.Table(keys, np.arange(len(keys))[:, None])
        assert table.rows[table.find(keys), 0].tolist() == list(range(len(keys)))
        assert (table.find(draw.integers(2 ** 63, 2 ** 64, 9000, np.uint64)) == -1).all()


def test_small_chunks_give_the_same_result(docs, monkeypatch):
    some = docs.filter("doc_id < 200 or doc_id = 704").collect()
    codes, start, _ = encode([r["text"] for r in some])
    keys, reach = sequences(codes, start)
    names, n = np.unique(keys[reach == 4], return_counts=True)
    models = Models(["x", "y"], np.arange(len(names)) % 2, names, n)
    whole = models.needs([r["text"] for r in some])[0]
    monkeypatch.setattr(language_id, "CHUNK", 97)
    assert models.needs([r["text"] for r in some])[0] == pytest.approx(whole, rel=1e-4)


def test_nothing_to_learn_from(docs):
    found = identify_languages(docs, F.lit(False)).select("lang_pred", "score").distinct().collect()
    assert [tuple(r) for r in found] == [("und", 0.0)]
    assert identify_languages(docs.limit(0), F.lit(True)).isEmpty()
    one = identify_languages(docs.filter("lang = 'aa'"), F.lit(True)).filter("lang_pred = 'aa'")
    assert one.count() == docs.filter("lang = 'aa' and text is not null").count()
