"""Score texts with a small causal self-attention model over subword ids.

Each word is spelled in subwords of a public vocabulary, and a text ends with an end of
its own.  A small model, written in numpy, predicts every subword from those before it:

    log P(text) = sum of log P(subword | the subwords before it).

The choices at each step add up to one, so a text's score is the log of a probability.

Every subword has an id of its own.  The model first chooses among the common
ones and "the rest"; a rarer subword is then named by its group and its place in
the group, so its cost grows with the root of the vocabulary.  Overlapping
windows run over a text, and each scores only the tokens that are new in it.

Training is spread over the cluster: windows cover the whole of every training
document once, each partition takes gradient steps from the same weights, and the results
are averaged.  More ROUNDS can start again from the averages.
"""

from __future__ import annotations

import base64
import itertools
import math
import operator
import os
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegap.llm.tables import stored

IDS = 96                # ids of the model's first choice; the last two are the rest and the end
REST, END = IDS - 2, IDS - 1
RARE = IDS + 1          # first id of the rarer subwords; IDS itself marks a text's start
SPAN, FRESH = 32, 24    # tokens of a window, and those that are new in it
WIDTH = 16
ROUNDS = 1
PER_PARTITION = 32768   # training windows for one partition's steps
HEAD = 150_000          # most frequent words that every task knows
CACHE_WORDS = 500_000   # words whose subwords a worker remembers
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SHAPES = {"ids": (IDS + 1, WIDTH), "places": (SPAN, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
          "value": (WIDTH, WIDTH), "out": (IDS, WIDTH), "bias": (IDS,)}
SIZE = sum(math.prod(s) for s in SHAPES.values())
HIDDEN = np.triu(np.full((SPAN, SPAN), -1e9, np.float32), 1)  # a token sees itself and what came before
NEVER = -1e4            # score of a choice that isn't there

ONES = np.ones((SPAN, 1), np.float32)
ROOT = np.float32(math.sqrt(WIDTH))
TOGETHER = 96  # windows scored at once, few enough to stay in the processor's cache


def words_of(text: str | None) -> list[bytes]:
    """Words with A-Z lower-cased."""
    return (text or "").encode().lower().split()


def held_out(doc_id: str | None) -> bool:
    return zlib.crc32((doc_id or "").encode()) % 7 == 2


class Subwords(dict[bytes, bytes]):
    """The subwords of each word, by a public vocabulary of ranks, as packed 16-bit numbers."""
    loaded: dict[str, "Subwords"] = {}

    def __init__(self, path: str):
        import tiktoken
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.size = len(ranks)
        self.encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    @classmethod
    def of(cls, path: str) -> "Subwords":
        """One instance for each worker process."""
        if path not in cls.loaded:
            cls.loaded[path] = cls(path)
        return cls.loaded[path]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHE_WORDS:
            self.clear()
        found = self[word] = array("H", self.encoding.encode_ordinary(" " + word.decode(errors="ignore"))).tobytes()
        return found

    def spell(self, words: list[bytes]) -> np.ndarray:
        """All subwords of the words, in order."""
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.uint16)


def group_size(rare: int) -> int:
    return math.isqrt(rare - 1) + 1


def shapes(rare: int) -> dict[str, tuple[int, ...]]:
    """Shapes of all weights of a model with so many rarer subwords."""
    if not rare:
        return SHAPES
    each = group_size(rare)
    groups = -(-rare // each)
    return SHAPES | {"ids": (RARE + rare, WIDTH), "group": (groups, WIDTH), "group_bias": (groups,),
                     "stretch": (groups, WIDTH), "member": (each, WIDTH), "member_bias": (rare,)}


def unpack(flat: np.ndarray, rare: int = 0) -> dict[str, np.ndarray]:
    """Views of the weights by name."""
    found, at = {}, 0
    for name, shape in shapes(rare).items():
        found[name] = flat[at:at + math.prod(shape)].reshape(shape)
        at += found[name].size
    return found


def first_choice(ids: np.ndarray) -> np.ndarray:
    return np.where(ids < RARE, ids, REST)


def lowered(z: np.ndarray) -> np.ndarray:
    """The scores, with rows whose exp could overflow moved down in place."""
    if z.size and z.max() > 60:
        z -= np.maximum(z.max(-1, keepdims=True) - 60, 0)
    return z


def forward(w: dict[str, np.ndarray], seen: np.ndarray, fresh: int = SPAN):
    """What the model knows after each of the last ``fresh`` tokens of windows, and what led to it."""
    x = w["ids"].take(seen, 0)
    x += w["places"]
    own = x[:, SPAN - fresh:]
    q, k, v = own @ (w["query"] / ROOT), x @ w["key"], x @ w["value"]
    a = q @ np.ascontiguousarray(k.transpose(0, 2, 1))
    a += HIDDEN[SPAN - fresh:]
    total = np.exp(lowered(a), out=a) @ ONES
    found = a @ v
    found /= total
    return own + found, (x, q, k, v, a, total, found)


def choices(w: dict[str, np.ndarray], h: np.ndarray, ids: np.ndarray) -> Iterator[tuple]:
    """The choices that name each id: one of the common ones, then the rest's group, then the place in it.

    Gives the choice's name, the rows concerned (rarer ids in order), their groups, what is known there,
    the scores of all options, what to add to each option's score, and the option taken.
    """
    yield "out", slice(None), None, h, h @ w["out"].T, w["bias"], first_choice(ids)
    rows = np.flatnonzero(ids >= RARE)
    if not len(rows):
        return
    each = len(w["member"])
    rows = rows[np.argsort(ids[rows])]
    group, place = np.divmod(ids[rows] - RARE, each)
    known = h.take(rows, 0)
    yield "group", rows, group, known, known @ w["group"].T, w["group_bias"], group
    usual = np.full((len(w["group"]), each), NEVER, np.float32)
    usual.ravel()[:len(w["member_bias"])] = w["member_bias"]
    known *= w["stretch"].take(group, 0)
    z = known @ w["member"].T
    z += usual.take(group, 0)
    yield "member", rows, group, known, z, np.zeros(each, np.float32), place


def gradient(w: dict[str, np.ndarray], seen: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Gradient of the mean cross entropy; tokens wanted as -1 don't count."""
    h, (x, q, k, v, a, total, found) = forward(w, seen)
    flat, shape = h.reshape(-1, WIDTH), h.shape
    counts = (wanted.ravel() >= 0).astype(np.float32)
    counts /= max(1, counts.sum())
    slope = np.zeros(sum(part.size for part in w.values()), np.float32)
    g = unpack(slope, len(w.get("member_bias", ())))
    dh = np.zeros_like(flat)
    for name, rows, group, known, z, bias, taken in choices(w, flat, wanted.ravel()):
        # The largest arrays of a step, so they are changed in place and as rarely as possible.
        p, usual = np.exp(lowered(z), out=z), np.exp(bias)
        sums = p @ usual
        p[np.arange(len(p)), taken] -= sums / usual[taken]
        share = counts[rows] / sums
        g[name][:] = (p.T @ (known * share[:, None])) * usual[:, None]
        back = p @ (w[name] * usual[:, None])
        back *= share[:, None]
        if name == "member":
            starts = np.flatnonzero(np.diff(group, prepend=-1))
            g["stretch"][group[starts]] = np.add.reduceat(back * flat.take(rows, 0), starts)
            p *= share[:, None]
            apart = np.zeros((len(w["group"]), p.shape[1]), np.float32)
            apart[group[starts]] = np.add.reduceat(p, starts)
            g["member_bias"][:] = apart.ravel()[:len(w["member_bias"])]
            back *= w["stretch"].take(group, 0)
        else:
            g["bias" if name == "out" else "group_bias"][:] = (share @ p) * usual
        dh[rows] += back
    dh = dh.reshape(shape)
    spread = dh / total
    dv = a.transpose(0, 2, 1) @ spread
    da = spread @ np.ascontiguousarray(v.transpose(0, 2, 1))
    da -= np.einsum("bsw,bsw->bs", spread, found)[:, :, None]
    a *= da
    dq, dk = a @ k, a.transpose(0, 2, 1) @ q
    dq /= ROOT
    dx, x = dh.reshape(-1, WIDTH), x.reshape(-1, WIDTH)
    for name, d in (("query", dq), ("key", dk), ("value", dv)):
        d = d.reshape(-1, WIDTH)
        g[name][:] = x.T @ d
        dx += d @ w[name].T
    g["places"][:] = dx.reshape(shape).sum(0)
    np.add.at(g["ids"].reshape(-1), (seen.reshape(-1, 1) * WIDTH + np.arange(WIDTH)).ravel(), dx.ravel())
    return slope


def descend(flat: np.ndarray, windows: np.ndarray, batch: int = 64, rate: float = 0.01,
            rare: int = 0) -> np.ndarray:
    """One pass of Adam steps over training windows (SPAN + 1 ids each, -1 after a text's end).

    Weights that a step doesn't use stay as they are.
    """
    flat, m, v = flat.copy(), np.zeros(len(flat), np.float32), np.zeros(len(flat), np.float32)
    for t, at in enumerate(range(0, len(windows), batch), 1):
        part = windows[at:at + batch]
        slope = gradient(unpack(flat, rare), np.maximum(part[:, :-1], 0), part[:, 1:])
        used = np.flatnonzero(slope != 0)
        slope = slope[used]
        m[used] = m_used = 0.9 * m[used] + 0.1 * slope
        v[used] = v_used = 0.99 * v[used] + 0.01 * slope ** 2
        flat[used] -= rate * (m_used / (1 - 0.9 ** t)) / (np.sqrt(v_used / (1 - 0.99 ** t)) + 1e-8)
    return flat


def windows_of(ids: np.ndarray) -> np.ndarray:
    """Overlapping windows over a text (SPAN + 1 ids each, -1 after its end).

    The first window scores all its tokens, each later one its last FRESH.
    """
    n = max(0, -(-(len(ids) - SPAN) // FRESH)) + 1
    padded = np.full(1 + (n - 1) * FRESH + SPAN, -1, np.int32)
    padded[0], padded[1:len(ids) + 1] = IDS, ids
    return np.lib.stride_tricks.sliding_window_view(padded, SPAN + 1)[::FRESH]


def training_windows(ids: np.ndarray) -> np.ndarray:
    """Windows over a whole text, in which each token is wanted once (SPAN + 1 ids each, -1 after its end)."""
    padded = np.full(1 + -(-len(ids) // SPAN) * SPAN, -1, np.int32)
    padded[0], padded[1:len(ids) + 1] = IDS, ids
    return np.lib.stride_tricks.sliding_window_view(padded, SPAN + 1)[::SPAN]


def context_gain(w: dict[str, np.ndarray], texts: list[np.ndarray], usual: np.ndarray) -> np.ndarray:
    """Per text, the sum over tokens of log10 P(id | context), less each id's ``usual`` (a natural log)."""
    total = np.zeros(len(texts))
    cut = [windows_of(t) for t in texts]
    for windows, owner, fresh in (
            (np.concatenate([c[:1] for c in cut]), np.arange(len(cut)), SPAN),
            (np.concatenate([c[1:] for c in cut]), np.repeat(np.arange(len(cut)), [len(c) - 1 for c in cut]), FRESH)):
        for at in range(0, len(windows), TOGETHER):
            part = windows[at:at + TOGETHER]
            h, _ = forward(w, np.maximum(part[:, :-1], 0), fresh)
            ids = part[:, SPAN + 1 - fresh:].ravel()
            gain = -usual.take(np.maximum(ids, 0)).astype(float)
            for _, rows, _, _, z, bias, taken in choices(w, h.reshape(-1, WIDTH), ids):
                own = lowered(z)[np.arange(len(z)), taken] + bias[taken]
                gain[rows] += own - np.log(np.exp(z, out=z) @ np.exp(bias))
            gain[ids < 0] = 0
            total += np.bincount(owner[at:at + TOGETHER], gain.reshape(-1, fresh).sum(1), len(texts))
    return total / math.log(10)


def count_words(docs: DataFrame) -> DataFrame:
    """word and n over all training documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                if not held_out(doc_id):
                    found.update(words_of(text))
            yield pd.DataFrame({"word": list(found), "n": np.fromiter(found.values(), np.int64, len(found))})
    return docs.mapInPandas(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, id_of: np.ndarray, usual: np.ndarray, vocabulary: str, n_docs: int,
          n_tokens: int) -> np.ndarray:
    """Weights of the attention model, from all tokens of every training document."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        subwords, number, long = Subwords.of(vocabulary), itertools.count(), 4 * (SPAN + 1)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part, names, windows = batch.iloc[at:at + 256], [], []
                for doc_id, text in zip(part["doc_id"], part["text"]):
                    if not held_out(doc_id):
                        ids = np.append(id_of[subwords.spell(words_of(text))], END)
                        packed = training_windows(ids).tobytes()
                        windows += [packed[start:start + long] for start in range(0, len(packed), long)]
                        names += [doc_id] * (len(windows) - len(names))
                if windows:
                    order = list(itertools.islice(number, len(names)))
                    yield pd.DataFrame({"doc_id": names, "number": order, "ids": windows})

    rare = max(0, len(usual) - RARE)
    size = sum(map(math.prod, shapes(rare).values()))
    # A text's last window is half full on average.  A partition's windows outweigh the weights it returns.
    parts = max(1, round((n_tokens / SPAN + n_docs / 2) / max(PER_PARTITION, size - SIZE)))
    # Dealt by name and number, not by content, so the windows of copies spread over all partitions.
    windows = stored(docs.mapInPandas(cut, "doc_id string, number bigint, ids binary").repartition(
        parts, F.xxhash64("doc_id", "number")).select("ids"), "lm-windows")
    random = np.random.default_rng(5)
    flat = (random.standard_normal(size) * 0.1).astype(np.float32)
    first = unpack(flat, rare)
    first["bias"][:] = usual[:IDS]
    if rare:
        first["stretch"] += 1
        first["member_bias"][:] = usual[RARE:]
        first["group_bias"][:] = np.log(np.add.reduceat(np.exp(usual[RARE:]), np.arange(0, rare, group_size(rare))))
    for turn in range(ROUNDS):
        def steps(batches: Iterator[pd.DataFrame], flat=flat, turn=turn) -> Iterator[pd.DataFrame]:
            held = [np.frombuffer(b"".join(batch["ids"]), np.int32).reshape(-1, SPAN + 1) for batch in batches]
            if sum(map(len, held)):
                held = np.concatenate(held)
                held = held[np.random.default_rng(turn).permutation(len(held))]
                new = descend(flat, held, rate=0.01 / (turn + 1), rare=rare)
                used = np.flatnonzero(new != flat)
                yield pd.DataFrame({"place": used, "value": new[used] * len(held), "n": len(held)})
        # One sum for each weight, whatever the number of partitions, over those that used it.
        means = windows.mapInPandas(steps, "place int, value double, n bigint").groupBy("place").agg(
            (F.sum("value") / F.sum("n")).alias("value")).toPandas()
        flat[means["place"]] = means["value"]
    return flat


def score_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Score every document after learning from those that aren't held out.

    Returns one row per input row: doc_id, held_out, n_tokens (words and one
    end), n_known (tokens seen in training), train_tokens, base_score (log10
    probability by add-one word counts) and score (log10 probability by the attention
    model).  A null text is empty and scores its end.  Repeated rows score alike.
    """
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    counts = stored(count_words(rows), "lm-words")
    sums = counts.agg(F.count("*").alias("types"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    split = F.crc32(F.coalesce("doc_id", F.lit(""))) % 7 == 2
    ends = rows.filter(~split).count()
    n_train, types = sums.words + ends, sums.types + (ends > 0)
    floor = math.log10(n_train + types + 1)

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        subwords = Subwords.of(vocabulary)
        for batch in batches:
            words = batch["word"].tolist()
            times = np.repeat(batch["n"].to_numpy(np.int64), [len(subwords[w]) // 2 for w in words])
            found = pd.Series(times).groupby(subwords.spell(words)).sum()
            yield pd.DataFrame({"subword": found.index, "n": found.to_numpy()})
    # One row for each subword of the vocabulary at most.
    met = counts.select("word", "n").mapInPandas(spell, "subword int, n bigint").groupBy("subword").agg(
        F.sum("n").alias("n")).orderBy(F.desc("n"), "subword").toPandas()
    rare = max(0, len(met) - REST) + 1  # the last stands for subwords that training never meets
    place = np.arange(len(met))
    id_of = np.full(65536, RARE + rare - 1, np.int32)
    id_of[met["subword"]] = np.where(place < REST, place, place - REST + RARE)
    # Counts are raised by one; all subwords that training never meets count as one.
    mass = np.zeros(RARE + rare)
    mass[id_of[met["subword"]]] = met["n"] + 1
    mass[END], mass[-1] = ends + 1, 1
    mass[REST] = mass[RARE:].sum()
    with np.errstate(divide="ignore"):
        usual = np.maximum(np.log(mass / mass[:IDS].sum()), NEVER).astype(np.float32)
    spark = docs.sparkSession.sparkContext
    model = spark.broadcast((train(rows, id_of, usual, vocabulary, ends, int(met["n"].sum()) + ends), id_of))

    # Every task knows the HEAD most frequent words; the others meet their counts in a join.
    head = counts.orderBy(F.desc("n"), "word").limit(HEAD).toPandas()
    frequent = spark.broadcast(dict(zip(map(bytes, head["word"]), np.log10(head["n"] + 1).tolist())))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        subwords, known = Subwords.of(vocabulary), frequent.value
        flat, id_of = model.value
        weights = unpack(flat, rare)
        # Each subword that training never met has an equal part of what they have together.
        parts = np.zeros(RARE + rare)
        parts[-1] = math.log(max(1, np.count_nonzero(id_of[:subwords.size] == len(parts) - 1)))
        for batch in batches:
            for at in range(0, len(batch), 256):
                part, out, texts = batch.iloc[at:at + 256], [], []
                for doc_id, text in zip(part["doc_id"], part["text"]):
                    words = words_of(text)
                    texts.append(np.append(id_of[subwords.spell(words)], END))
                    found = list(map(known.get, words))
                    others = Counter(itertools.compress(words, map(operator.not_, found)))
                    out.append((doc_id, held_out(doc_id), len(words) + 1, len(words) - others.total() + (ends > 0),
                                math.fsum(filter(None, found)) + math.log10(ends + 1) - floor * (len(words) + 1),
                                list(others), list(others.values())))
                table = pd.DataFrame(out, columns=["doc_id", "held_out", "n_tokens", "n_known", "base", "words", "times"])
                yield table.assign(score=context_gain(weights, texts, parts))

    scored = stored(rows.mapInPandas(score, (
        "doc_id string, held_out boolean, n_tokens bigint, n_known bigint, base double, "
        "words array<binary>, times array<bigint>, score double")).withColumn("row", F.monotonically_increasing_id()),
        "lm-scores")
    others = scored.select("row", F.explode(F.arrays_zip("words", "times")).alias("w")).select(
        "row", F.col("w.words").alias("word"), F.col("w.times").alias("times"))
    more = others.join(counts, "word").groupBy("row").agg(
        F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("sum"))
    return scored.drop("words", "times").join(more, "row", "left").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("sum", F.lit(0.0))).alias("base_score"), "score")


def default_vocabulary() -> str:
    """The many-language vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
