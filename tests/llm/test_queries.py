"""The queries over whole tables against plain Python, on made-up documents."""

from __future__ import annotations

import hashlib
import random
import re
import tempfile
import zlib
from collections import Counter, defaultdict

import pytest

from pricegap.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Invented personal data, valid and not, between ordinary words and symbols.
BITS = ["word", "Wörter", "a.b@c.example.org", "x@y", "10.0.0.1", "999.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111",
        "4111-1111-1111-1112", "+1 (415) 555-2671", "+12", "#*$", "<b>&", "\U0001F600", "the same three words", "\n", "\n\n",
        "line one\nline one\n", "\t", "1" * 30, "+49-30-1234567890", "\x0b", "\x1f"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(11)
    made = [" ".join(draw.choices(BITS, k=draw.randint(1, 90))) for _ in range(150)]
    return dict(enumerate([None, "", " \n", "one", "same " * 4000, made[0], *made]))


@pytest.fixture(scope="module")
def root(spark, texts):
    folder = tempfile.mkdtemp(prefix="queries-")
    rows = [(i, t, "en", [None, "a", "b", "b", "b\U0001F600", "b～"][i % 6]) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").write.parquet(
        f"{folder}/documents.parquet")
    return folder


def luhn(digits):
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def certain_spans(text):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15)}
    found = [(m.start(), i, kind, m.end()) for i, (kind, (pattern, valid)) in enumerate(kinds.items())
             for m in re.finditer(pattern, text or "", re.A) if valid(m.group())]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_personal_data(spark, root, texts):
    for row in queries.personal_data(spark, root).collect():
        spans = certain_spans(texts[row["doc_id"]])
        counts = Counter(kind for kind, _, _ in spans)
        text = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert [row[f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [counts[k] for k in ("email", "ip", "card", "phone")]
        assert row["base_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert set(filter(None, text.split(","))) <= set(row["spans"].split(","))


def test_quality_measurements(spark, root, texts):
    for row in queries.quality_rules(spark, root).collect():
        text = texts[row["doc_id"]] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                    len(repeated))
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert row["base_failed"] == failed and not (failed and row["kept"])


def test_shards(spark, root, texts):
    rows = queries.balanced_shards(spark, root).collect()
    places, load = defaultdict(list), Counter()
    for row in rows:
        data = (texts[row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        places[row["shard"]].append(row["slot"])
        load[row["shard"]] += row["size"]
    assert len(rows) == len(texts) and set(places) <= set(range(8))
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    # One long text outweighs a fair share; the others are even.
    rest = sorted(load.values())[:-1]
    assert max(rest) - min(rest) <= 20


def test_source_targets(spark, root, texts):
    """Weights 1, 2, 3 and so on by code point of the source, null last, capped at three times its size."""
    names = ["a", "b", "b～", "b\U0001F600", None]
    sizes, taken = Counter(), Counter()
    rows = queries.mix_by_source(spark, root).collect()
    source = {i: [None, "a", "b", "b", "b\U0001F600", "b～"][i % 6] for i in texts}
    for row in rows:
        assert row["size"] == len(WORD.findall(texts[row["doc_id"]] or "")) and 0 <= row["taken"] <= 3 * row["size"]
        sizes[source[row["doc_id"]]] += row["size"]
        taken[source[row["doc_id"]]] += row["taken"]
    weights = {name: i % 3 + 1 for i, name in enumerate(names)}
    targets, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        share = {n: left * weights[n] / sum(weights[m] for m in free) for n in free}
        full = {n for n in free if share[n] > 3 * sizes[n]}
        targets |= {n: 3.0 * sizes[n] for n in full} if full else share
        left -= sum(3 * sizes[n] for n in full)
        free = free - full if full else set()
    for row in rows:
        name = source[row["doc_id"]]
        assert row["source_size"] == sizes[name] and row["target"] == pytest.approx(targets[name])
    longest = max(row["size"] for row in rows)
    assert all(abs(taken[n] - targets[n]) <= longest for n in names)
