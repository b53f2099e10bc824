"""Text corpus operators against brute force, on small rows that include odd ones."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pricegap.llm import (language_model, mixing, near_duplicates, packing, pii, quality_classifier,
                          repeated_passages, rules, sharding, topk)
from pricegap.llm.tables import stored, word_count

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string"
PROSE = " ".join(f"word{i * i % 97}x{i % 13}" for i in range(90))
# Invented texts: copies, near copies, no text, no words, a repeated line, a long run and non-ASCII.
TEXTS = [PROSE, PROSE, PROSE + " end", "Other " + PROSE, None, "", " \n\t", "one two", "ONE two",
         "line a b c\n" * 30, "x" * 5000, "é " * 300, PROSE[:400] + " \U0001F600 " + PROSE[200:],
         "Write to ann@mail.example.com or +1 (415) 555-2671, card 4111 1111 1111 1111, host 10.0.0.1."]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, [None, "a", "b"][i % 3], None, "clash") for i, t in enumerate(TEXTS)]
    return stored(spark.createDataFrame(rows, SCHEMA), "test-docs")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.filter("false")


def test_mix_reaches_targets_and_repeats(spark, docs, nothing):
    many = spark.range(3000).select("id", F.lit("w " * 7).alias("text"), F.when(F.col("id") % 3 < 2, F.concat(
        F.lit("s"), F.col("id") % 3)).alias("source")).withColumnRenamed("id", "doc_id")
    mixed = mixing.mix_sources(many, word_count(F.col("text")))
    rows = mixed.groupBy("document.source").agg(F.sum("taken"), F.first("target")).collect()
    assert len(rows) == 3 and all(abs(taken - target) <= 7 for _, taken, target in rows)
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(
        many.repartition(5), word_count(F.col("text"))).collect())
    odd = mixing.mix_sources(docs, word_count(F.col("text")))
    assert odd.count() == len(TEXTS) and odd.filter("taken > 3 * size").isEmpty()
    assert mixing.emit_copies(odd).columns == docs.columns
    assert mixing.mix_sources(nothing, F.lit(1)).isEmpty()


def test_targets_stop_at_three_times_the_size(spark):
    sizes = spark.createDataFrame([("a", 700), ("b", 10), (None, 290)], "source string, source_size bigint")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert got["b"] == 30 and got["a"] == pytest.approx(970 / 4) and got[None] == pytest.approx(970 * 3 / 4)


def test_personal_data_is_found_and_redacted(docs, nothing):
    found = pii.find_personal_data(docs)
    spans = {r[0]: r[1] for r in found.select("document.doc_id", pii.span_text(F.col("spans"))).collect()}
    text = TEXTS[-1]
    places = [(k, text.index(v), len(v)) for k, v in (
        ("email", "ann@mail.example.com"), ("phone", "+1 (415) 555-2671"), ("card", "4111 1111 1111 1111"),
        ("ip", "10.0.0.1"))]
    assert spans.pop(len(TEXTS) - 1) == ",".join(f"{k}:{a}:{a + n}" for k, a, n in places)
    assert set(spans.values()) == {""}
    clean = {r["doc_id"]: r["text"] for r in pii.redact(found).collect()}
    assert clean[len(TEXTS) - 1] == "Write to <email> or <phone>, card <card>, host <ip>."
    assert all(clean[i] == t for i, t in enumerate(TEXTS[:-1]))
    assert pii.redact(pii.find_personal_data(nothing)).isEmpty()


@pytest.mark.parametrize("text, kinds", [
    ("a@b.c_d@e.f", ["email", "email"]), ("4111 1111 1111 1112", []), ("1.2.3.256", []), ("1.2.3.4.5.6.7.8", ["ip", "ip"]),
    ("IBAN DE89 3704 0044 0532 0130 00.", ["iban"]), ("IBAN DE88 3704 0044 0532 0130 00.", []),
    ("call (415) 555-2671", ["national_phone"]), ("part (415) 555-2671", []),
    ("call 415-555-2671", ["national_phone"]), ("1" * 9000, [])])
def test_validators_and_context(spark, text, kinds):
    found = pii.find_personal_data(spark.createDataFrame([(text,)], "text string"))
    assert [s["kind"] for s in found.first()["spans"]] == kinds


def test_packing_round_trip(docs, nothing):
    from tokenizers import Tokenizer
    path = packing.default_tokenizer()
    plain = Tokenizer.from_file(path)
    rows = packing.pack_pieces(stored(packing.cut_documents(docs, path, 64, with_ids=True), "test-pieces"), 64).collect()
    ids, used = defaultdict(bytes), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        assert r["start"] * 4 == len(ids[r["doc_id"]])
        ids[r["doc_id"]] += bytes(r["ids"])
        used[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, t in enumerate(TEXTS):
        assert np.frombuffer(ids[i], "<u4").tolist() == plain.encode(t or "", add_special_tokens=False).ids + [1]
    for held in used.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack_pieces(stored(packing.cut_documents(nothing, path), "test-pieces")).isEmpty()


def test_plan_wastes_little():
    random = np.random.default_rng(1)
    lengths = Counter(np.clip(random.lognormal(5.5, 1, 50_000), 1, 2048).astype(int).tolist())
    plan = packing.plan_windows(dict(lengths))
    windows = (plan["sequence"].max() + 1) * 2048
    assert sum(k * n for k, n in lengths.items()) > 0.98 * windows


def test_near_duplicates_match_brute_force(docs, nothing):
    def shingles(t):
        w = (t or "").encode().lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    sets, group = [shingles(t) for t in TEXTS], list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    rows = near_duplicates.near_duplicates(docs).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(i, len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))]
    assert near_duplicates.near_duplicates(nothing).isEmpty()


def test_rare_links_in_crowded_buckets(spark, monkeypatch):
    # Invented texts: all share a passage, and only each two neighbours share most of the rest.
    monkeypatch.setattr(near_duplicates, "SMALL", 3)
    shared = " ".join(f"common{i}" for i in range(120))
    texts = [(i, f"{shared} " + " ".join(f"own{i // 2}x{j}" for j in range(50)) + f" last{i}") for i in range(300)]
    docs = stored(spark.createDataFrame(texts, "doc_id bigint, text string"), "test-docs")
    rows = near_duplicates.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: i - i % 2 for i in range(300)}


def test_links_to_one_member_of_a_large_group(spark, monkeypatch):
    # Invented texts: one large group, texts like one member only, and texts like none.
    for name, value in {"SMALL": 3, "TILE": 16, "COLUMNS": 64}.items():
        monkeypatch.setattr(near_duplicates, name, value)
    common = [f"common{i}" for i in range(200)]

    def text(first, own):
        return " ".join(common[first:] + [f"own{own}x{j}" for j in range(28)])
    texts = [text(0, i) for i in range(100)] + [text(40, i) for i in range(70, 100)] + [
        text(40, i) for i in range(100, 110)]
    docs = stored(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), "test-docs")
    rows = near_duplicates.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: 0 if i < 130 else i for i in range(140)}


def test_texts_without_doc_id_are_linked(spark):
    # Invented texts: a near copy that occurs only without doc_id.
    rows = [(7, PROSE), (None, PROSE + " end"), (None, "quite another text of seven words")]
    docs = stored(spark.createDataFrame(rows, "doc_id bigint, text string"), "test-docs")
    got = near_duplicates.near_duplicates(docs).collect()
    assert {(r["doc_id"], r["component_id"], r["kept"]) for r in got} == {
        (7, 7, True), (None, 7, False), (None, None, True)}


def test_tiles_count_shared_elements(monkeypatch):
    monkeypatch.setattr(near_duplicates, "COLUMNS", 7)
    random = np.random.default_rng(5)
    sets = [np.unique(random.integers(0, 60, n)).astype(np.uint64) for n in (1, 5, 40, 60, 90)]
    got = near_duplicates.shared_counts(sets[:3], sets[1:])
    assert got.tolist() == [[len(np.intersect1d(a, b)) for b in sets[1:]] for a in sets[:3]]


def test_signatures_estimate_similarity():
    random = np.random.default_rng(3)
    pool = random.integers(0, 2 ** 63, 1500).astype(np.uint64)
    sets = np.concatenate([pool[:1200], pool[300:]])
    got = near_duplicates.super_minhash(sets, np.repeat([0, 1], 1200), 2, 160)
    assert abs((got[0] == got[1]).mean() - 0.6) < 0.12


def test_shards_are_even_and_gapless(docs, nothing):
    records = stored(sharding.with_virtual_slot(docs.select("doc_id", (F.octet_length(F.coalesce(
        "text", F.lit(""))) + 1).alias("size")), ["doc_id"]), "test-records")
    placed, table = sharding.shard_records(records, 2, ["doc_id"])
    rows = placed.collect()
    for shard in (0, 1):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(
            range(sum(r["shard"] == shard for r in rows)))
    assert len(rows) == len(TEXTS) and table.select("version").distinct().count() == 2
    assert sharding.shard_records(records.filter("false"), 2, ["doc_id"])[0].isEmpty()


def test_a_later_run_edits_the_stored_map(spark):
    records = stored(sharding.with_virtual_slot(spark.range(3000).select("id", F.lit(10).alias("size")), ["id"]),
                     "test-records")
    before, table = sharding.shard_records(records, 4, ["id"])
    after, table = sharding.shard_records(records, 5, ["id"], last=stored(table, "test-map"))
    old, new = ({r["id"]: r["shard"] for r in f.collect()} for f in (before, after))
    assert {r[0] for r in table.select("version").distinct().collect()} == {1, 2, 3}
    assert set(new.values()) == set(range(5)) and sum(old[i] == new[i] for i in old) > 0.7 * len(old)


def test_removed_shards_leave_their_slots_to_the_others():
    sizes = {slot: 10 + slot % 7 for slot in range(sharding.SLOTS)}
    five = sharding.rebalance(sharding.first_map(5), sizes, 5)
    four = sharding.rebalance(five, sizes, 4)
    load = Counter()
    for slot, size in sizes.items():
        load[four[slot]] += size
    assert set(load) == set(range(4)) and max(load.values()) - min(load.values()) <= 1
    assert sum(a != b for a, b in zip(five, four)) < sharding.SLOTS / 2


def test_another_shard_takes_only_whole_slots():
    sizes = {s: 100 + s % 7 for s in range(512)}
    before = sharding.rebalance(sharding.first_map(4, 512), sizes, 4)
    after = sharding.rebalance(before, sizes, 5)
    load = Counter()
    for slot, shard in enumerate(after):
        load[shard] += sizes[slot]
    assert max(load.values()) - min(load.values()) <= 7


def test_top_k_matches_brute_force(spark):
    random = np.random.default_rng(2)
    vectors = random.integers(-50, 50, (60, 7))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(98, None), (99, [1, None]), (100, [5])]
    frame = spark.createDataFrame([*rows, rows[3]], "vec_id bigint, vector array<bigint>")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"])
           for r in topk.top_k(frame, F.col("vec_id") % 10 == 0, 5).collect()}
    want = {}
    for q in range(0, 60, 10):
        best = sorted((-int(vectors[q] @ vectors[j]), j) for j in range(60) if j != q)[:5]
        want |= {(q, n): (j, -s) for n, (s, j) in enumerate(best, 1)}
    assert got == want


def test_top_k_of_many_copies_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 900)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 60)
    vectors = np.random.default_rng(4).integers(-50, 50, (12, 6))[np.arange(300) % 12]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, vector array<bigint>")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"])
           for r in topk.top_k(frame, F.col("vec_id") % 20 == 0, 5).collect()}
    want = {}
    for q in range(0, 300, 20):
        best = sorted((-int(vectors[q] @ vectors[j]), j) for j in range(300) if j != q)[:5]
        want |= {(q, n): (j, -s) for n, (s, j) in enumerate(best, 1)}
    assert got == want


def test_a_pair_of_blocks_returns_k_entries_a_query_however_many_tie():
    rows = pd.DataFrame({"dimension": 4, "place": 0, "others": 1, "vec_id": range(900), "vector": [[1, 2, 3, 4]] * 900,
                         "cutoff": 30})
    block = topk._pack(rows).iloc[0].to_dict()
    pair = pd.DataFrame({"dimension": [4], "query_blocks_rows": [block], "blocks_rows": [block]})
    for phase in (topk._best_of_slices(5), topk._at_least_cutoff(5)):
        found = pd.concat(phase(iter([pair])))
        assert len(found) == 900 * 5 and set(found["score"]) == {30}
    assert sorted(found.loc[found["query_id"] == 2, "vec_id"]) == [0, 1, 3, 4, 5]


def test_repeated_passages_match_brute_force(docs, nothing):
    seen, want = set(), []
    for i, t in enumerate(TEXTS):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            if data[s:s + 100] in seen:
                gone[s:s + 100] = b"\1" * 100
            seen.add(data[s:s + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want.append((i, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept))
    rows = repeated_passages.remove_repeated_passages(docs).orderBy("doc_id").collect()
    assert [(*r[:4], bytes(r[4])) for r in rows] == want
    assert repeated_passages.remove_repeated_passages(nothing).isEmpty()


@pytest.mark.parametrize("parts", [1, 6])
def test_equal_rows_do_not_repeat_each_other(spark, parts):
    # Invented texts: equal rows with and without doc_id, and a later document that holds the first.
    other = " ".join(f"other{i}" for i in range(60))
    rows = [(1, PROSE), (1, PROSE), (1, PROSE), (2, "New. " + PROSE), (2, "New. " + PROSE), (None, other), (None, other)]
    docs = stored(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(parts), "test-docs")
    got = Counter((r["doc_id"], bytes(r["kept_bytes"]).decode())
                  for r in repeated_passages.remove_repeated_passages(docs).collect())
    assert got == {(1, PROSE): 3, (2, "New. "): 2, (None, other): 2}


def test_rule_ledger_and_ablations(docs, nothing):
    ledger = stored(rules.rule_ledger(docs).drop("document"), "test-ledger")
    assert ledger.count() == len(TEXTS)
    for row in ledger.collect():
        assert row["n_repeat_words"] <= row["n_words"] and row["n_dup_lines"] <= row["n_lines"]
    removed = rules.apply_policy(ledger, 1).filter("not kept").count()
    alone = {r["rule"]: (r["n_failing"], r["n_only_this_rule"]) for r in rules.ablations(ledger, 1).collect()}
    assert removed == alone["few_words"][0] + alone["repeated_windows"][1]
    assert rules.rule_ledger(nothing).isEmpty()


def test_classifier_learns_and_keeps_all_without_labels(spark, docs):
    good = [(i, f"{PROSE} fine{i % 9}", "en", "a") for i in range(300)]
    bad = [(1000 + i, f"{PROSE} awful dreadful{i % 9}", "en", "b") for i in range(300)]
    frame = spark.createDataFrame(good + bad, "doc_id bigint, text string, lang string, source string")
    labels = frame.select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("quality"), F.lit(0).alias("toxic"))
    found = quality_classifier.classify(frame, labels.filter("doc_id % 2 = 0"))
    assert found.filter(F.col("kept") != (F.col("document.doc_id") < 1000)).isEmpty()
    assert quality_classifier.classify(docs, labels.filter("false")).filter("kept").count() == len(TEXTS)


def test_attention_gradient():
    random = np.random.default_rng(4)
    flat = (random.standard_normal(language_model.SIZE) * 0.3).astype(np.float32)
    windows = random.integers(0, language_model.IDS, (3, language_model.SPAN + 1))

    def loss(w):
        h, _ = language_model.forward(language_model.unpack(w), windows[:, :-1])
        z = (h @ language_model.unpack(w)["out"].T + language_model.unpack(w)["bias"]).astype(float)
        p = np.take_along_axis(z, windows[:, 1:, None], 2)[:, :, 0] - np.log(np.exp(z).sum(-1))
        return -p.mean()
    slope = language_model.gradient(language_model.unpack(flat.copy()), windows[:, :-1], windows[:, 1:])
    way = random.standard_normal(len(flat)).astype(np.float32) * 1e-3
    assert (loss(flat + way) - loss(flat - way)) / 2 == pytest.approx(float(slope @ way), rel=0.02, abs=1e-6)


def test_rarer_subwords_have_probabilities_of_their_own():
    random, rare = np.random.default_rng(6), 11
    size = sum(math.prod(s) for s in language_model.shapes(rare).values())
    flat = (random.standard_normal(size) * 0.3).astype(np.float32)
    every = [i for i in range(language_model.RARE + rare) if i not in (language_model.REST, language_model.IDS)]
    text = random.choice(every[60:], 20)

    def log_p(flat, texts):
        return language_model.context_gain(language_model.unpack(flat, rare), texts, np.zeros(every[-1] + 1)) * math.log(10)
    ends = np.exp(log_p(flat, [np.append(text, i) for i in every]) - log_p(flat, [text]))
    assert ends.sum() == pytest.approx(1, rel=1e-3) and len(set(ends[-rare:].round(9))) == rare
    window = language_model.training_windows(text)
    slope = language_model.gradient(language_model.unpack(flat.copy(), rare), np.maximum(window[:, :-1], 0), window[:, 1:])
    way = random.standard_normal(size).astype(np.float32) * 1e-3
    change = (log_p(flat - way, [text]) - log_p(flat + way, [text]))[0] / 2 / len(text)
    assert change == pytest.approx(float(slope @ way), rel=0.02, abs=1e-6)


def windows_trained_on(spark, monkeypatch, rows):
    """Training windows of (doc_id, text) rows, each with its partition."""
    kept = []

    def keep(df, purpose):
        kept.append(stored(df.withColumn("part", F.spark_partition_id()), purpose))
        return kept[-1]
    monkeypatch.setattr(language_model, "stored", keep)
    monkeypatch.setattr(language_model, "ROUNDS", 0)
    monkeypatch.setattr(language_model, "PER_PARTITION", 50)
    language_model.train(spark.createDataFrame(rows, "doc_id string, text string"), np.zeros(65536, int),
                         np.zeros(language_model.IDS), language_model.default_vocabulary(), len(rows),
                         sum(len(t.split()) + 1 for _, t in rows))
    return kept[0].collect()


def test_training_covers_whole_texts(spark, monkeypatch):
    rows = [(str(i), "some words " * 50 * i) for i in range(9) if not language_model.held_out(str(i))]
    windows = [np.frombuffer(r["ids"], np.int32) for r in windows_trained_on(spark, monkeypatch, rows)]
    assert sum((w[1:] >= 0).sum() for w in windows) == sum(len(t.split()) + 1 for _, t in rows)


def test_windows_of_copies_spread(spark, monkeypatch):
    rows = [(str(i) if i % 2 else None, "one text in many copies") for i in range(600)]
    parts = Counter(r["part"] for r in windows_trained_on(spark, monkeypatch, rows))
    assert max(parts.values()) < sum(parts.values()) / 3


def test_words_of_a_subword_share_its_probability(docs, monkeypatch):
    """Each subword of every word counts, wherever in the word it stands; one more stands for all unknown ones."""
    used = []
    train = language_model.train
    monkeypatch.setattr(language_model, "train", lambda *args: used.append(args) or train(*args))
    vocabulary = language_model.default_vocabulary()
    rows = language_model.score_texts(docs, vocabulary).collect()
    _, id_of, usual, *_ = used[0]
    counts = Counter(w for r in rows if not r["held_out"] for w in language_model.words_of(TEXTS[r["doc_id"]]))
    assert b"x" * 5000 in counts
    ends = sum(not r["held_out"] for r in rows)
    subwords = Counter()
    for word, n in counts.items():
        for subword in language_model.Subwords.of(vocabulary).spell([word]).tolist():
            subwords[subword] += n
    total = sum(subwords.values()) + ends + len(subwords) + 2
    shares = {int(id_of[subword]): (n + 1) / total for subword, n in subwords.items()}
    assert len(shares) == len(subwords)
    shares[len(usual) - 1] = 1 / total
    shares[language_model.END] = (ends + 1) / total
    for i, share in shares.items():
        assert math.exp(usual[i]) == pytest.approx(share, rel=1e-4)


def test_every_subword_is_trained_on_and_scored(spark, monkeypatch):
    word, doc_id = "unbelievablenesswards", next(str(i) for i in range(99) if not language_model.held_out(str(i)))
    ids = language_model.Subwords.of(language_model.default_vocabulary()).spell([word.encode()] * 40)
    assert len(ids) > 2 * 40
    windows = windows_trained_on(spark, monkeypatch, [(doc_id, f"{word} " * 40)])
    assert sum((np.frombuffer(r["ids"], np.int32)[1:] >= 0).sum() for r in windows) == len(ids) + 1
    # Weights of zero give each of the common ids the same chance.
    weights = language_model.unpack(np.zeros(language_model.SIZE, np.float32))
    score = language_model.context_gain(weights, [ids % 50], np.zeros(language_model.IDS))
    assert score[0] == pytest.approx(-len(ids) * math.log10(language_model.IDS), rel=1e-4)


def test_language_model_base_scores(docs, nothing):
    vocabulary = language_model.default_vocabulary()
    rows = language_model.score_texts(docs, vocabulary).collect()
    counts = Counter(w for r in rows if not r["held_out"] for w in language_model.words_of(TEXTS[r["doc_id"]]))
    counts[None] = sum(not r["held_out"] for r in rows)
    total, types = sum(counts.values()), len(counts)
    for r in rows:
        words = [*language_model.words_of(TEXTS[r["doc_id"]]), None]
        assert (r["n_tokens"], r["n_known"]) == (len(words), sum(counts[w] > 0 for w in words))
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in words))
        assert math.isfinite(r["score"])
    assert language_model.score_texts(nothing, vocabulary).isEmpty()


def test_pipeline_stages_keep_columns_and_odd_rows(spark, docs, nothing):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for frame in (docs, nothing):
        for _, stage in corpus_pipeline.STAGES[1:4]:
            frame = stored(stage(spark, frame, root), "test-stage")
            assert frame.columns == docs.columns


def test_pipeline_returns_the_tokens_of_its_sequences(spark, docs):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(packing.default_tokenizer())
    twice = docs.unionByName(docs)  # as the mix of sources emits copies
    rows = corpus_pipeline.STAGES[-1][1](spark, twice, "").orderBy("sequence_id", "offset").collect()
    got = Counter(i for r in rows for i in np.frombuffer(bytes(r["ids"]), "<u4").tolist())
    assert all(len(r["ids"]) == 4 * r["length"] for r in rows)
    assert got == Counter(2 * [i for t in TEXTS for i in [*plain.encode(t or "", add_special_tokens=False).ids, 1]])
