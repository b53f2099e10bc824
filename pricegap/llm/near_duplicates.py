"""Near-duplicate documents by SuperMinHash, banding, verification and union-find.

Each element of a document's shingle set visits the signature's places in a
random order of its own, with values that rise along the way.  The ranks of one
element are thus correlated, which lowers the variance of the estimate, and a
document stops as soon as no later value can matter.  Documents that agree on a
band of the signature become candidates; every link is confirmed on full sets.

Documents with equal sets form a class, and only classes are compared.  Within
a bucket classes first meet the most common member, and only buckets that still
hold several components go on.  Small ones form the pairs left between
components.  Large ones are dealt out in tiles, blocks of classes against blocks,
which count all shared shingles at once and return links only.  So every pair of a
bucket is decided on full sets, whatever the bucket's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegap.llm.components import connected_components
from pricegap.llm.shingles import mix, shingle_set
from pricegap.llm.tables import stored

BANDS, ROWS = 40, 4      # a pair at 0.75 misses every band once in four million
PERCENT = 75
SMALL = 24               # members of a bucket of which all pairs are formed
TILE = 2048              # classes on each side of a tile
TILE_ELEMENTS = 1 << 22  # set elements on each side of a tile, about
COLUMNS = 2048           # shingles counted together in a tile
AT_ONCE = 1 << 17        # set elements sketched together

SKETCH = "doc_id string, n_shingles bigint, class binary, bands array<bigint>"


def super_minhash(elements: np.ndarray, owner: np.ndarray, owners: int, size: int) -> np.ndarray:
    """Signatures of ``owners`` sets; ``owner`` says whose each element is."""
    none = np.uint64(0xFFFFFFFFFFFFFFFF)
    signature = np.full(owners * size, none)
    order = None  # each remaining element's order of places
    for step in range(size):
        draw = mix(elements + np.uint64((step * 0xA0761D6478BD642F + 1) % 2 ** 64))
        other = step + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(size - step) >> np.uint64(32)).astype(np.int64)
        row = np.arange(len(elements))
        if order is None:
            order = np.broadcast_to(np.arange(size, dtype=np.uint8), (len(elements), size)).copy()
        place = order[row, other]
        order[row, other] = order[:, step]
        value = (draw >> np.uint64(32)) | np.uint64(step << 32)
        np.minimum.at(signature, owner * size + place, value)
        # Later values start at step + 1, so a set whose places all hold less is done.
        going = (signature.reshape(owners, size).max(axis=1) >> np.uint64(32) > step)[owner]
        if not going.any():
            break
        if not going.all():
            elements, owner, order = elements[going], owner[going], order[going]
    return signature.reshape(owners, size)


def _class_of(elements: np.ndarray) -> bytes:
    """Two independent sums over a set identify it."""
    return b"".join(mix(elements + np.uint64(k)).sum(dtype=np.uint64).tobytes() for k in (3, 5))


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts, start = batch["text"].tolist(), 0
        while start < len(texts):
            sets, held = [], 0
            while start + len(sets) < len(texts) and held < AT_ONCE:
                sets.append(shingle_set(texts[start + len(sets)]))
                held += len(sets[-1])
            sizes = np.array([len(s) for s in sets])
            all_ = np.concatenate(sets)
            signature = super_minhash(all_, np.repeat(np.arange(len(sets)), sizes), len(sets), BANDS * ROWS)
            rows = signature.reshape(len(sets), BANDS, ROWS)
            band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2]).copy()
            for i in range(ROWS):
                band = mix(band ^ rows[:, :, i]) + np.uint64(i)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].iloc[start:start + len(sets)].to_numpy(),
                "n_shingles": sizes,
                "class": [_class_of(s) for s in sets],
                "bands": [b if n else None for b, n in zip(band.view(np.int64), sizes)]})
            start += len(sets)


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingle_set(t) for t in batch["text"]]
        yield pd.DataFrame({"class": [_class_of(s) for s in sets], "shingles": [s.tobytes() for s in sets]})


def _similar(percent: int):
    """Keep pairs whose sets reach the similarity, in whole numbers."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                both = len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), True))
                keep.append(100 * both >= percent * (len(x) // 8 + len(y) // 8 - both))
            yield batch.loc[keep, ["a", "b"]]
    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar on their full sets."""
    one = sets.select(F.col("class").alias("a"), F.col("shingles").alias("x"))
    two = sets.select(F.col("class").alias("b"), F.col("shingles").alias("y"))
    # Sets differing too much in size can't be similar.
    close = (100 * F.least(F.length("x"), F.length("y")) >= percent * F.greatest(F.length("x"), F.length("y")))
    return pairs.join(one, "a").join(two, "b").filter(close).select("a", "b", "x", "y").mapInPandas(
        _similar(percent), "a binary, b binary")


def _ordered(one: str, two: str) -> Column:
    return F.struct(F.least(one, two).alias("a"), F.greatest(one, two).alias("b"))


def _open(members: DataFrame) -> DataFrame:
    """Rows (bucket, class, size, root) of buckets that hold several components, with n, the
    bucket's size, and outside: whether a row is not in a component that most of the bucket is in."""
    size = members.groupBy("bucket", "root").agg(F.count("*").alias("k")).groupBy("bucket").agg(
        F.sum("k").alias("n"), F.max(F.struct("k", "root")).alias("most"))
    return members.join(size.filter("most.k < n"), "bucket").withColumn(
        "outside", (F.col("root") != F.col("most.root")) | (2 * F.col("most.k") <= F.col("n"))).drop("most")


def _small_pairs(members: DataFrame) -> DataFrame:
    """All pairs (a, b) between components of small buckets."""
    held = members.groupBy("bucket").agg(F.sort_array(F.collect_list(F.struct("class", "root"))).alias("held"))
    return (held.select("held", F.explode("held").alias("one"))
            .select("one", F.explode(F.filter("held", lambda o: (o["class"] > F.col("one.class"))
                                              & (o["root"] != F.col("one.root")))).alias("two"))
            .select(F.col("one.class").alias("a"), F.col("two.class").alias("b")).distinct())


def shared_counts(rows: list[np.ndarray], columns: list[np.ndarray]) -> np.ndarray:
    """How many elements each set of ``rows`` shares with each set of ``columns``."""
    shared = np.zeros((len(rows), len(columns)))
    found = np.intersect1d(np.concatenate(rows), np.concatenate(columns))

    def places(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Which set each element in ``found`` is of, and its place there, by place."""
        elements, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        place = np.searchsorted(found, elements)
        common = place < len(found)
        common[common] = found[place[common]] == elements[common]
        order = np.argsort(place[common], kind="stable")
        return owner[common][order], place[common][order]

    sides = [(len(sets), *places(sets)) for sets in (rows, columns)]
    for low in range(0, len(found), COLUMNS):
        has = []
        for n, owner, place in sides:
            part = slice(*np.searchsorted(place, [low, low + COLUMNS]))
            has.append(np.zeros((n, COLUMNS), np.float32))
            has[-1][owner[part], place[part] - low] = 1
        shared += has[0] @ has[1].T
    return shared


def _tile_links(percent: int):
    """Links (a, b) between components among the classes of a tile."""
    def run(tile: pd.DataFrame) -> pd.DataFrame:
        sides = [tile[tile["asks"]], tile[~tile["asks"]]]
        if not all(map(len, sides)):
            return pd.DataFrame({"a": [], "b": []})
        sets = [[np.frombuffer(s, np.uint64) for s in side["shingles"]] for side in sides]
        both = shared_counts(*sets)
        sizes = [np.array([len(s) for s in side]) for side in sets]
        roots = np.split(pd.factorize(pd.concat([side["root"] for side in sides]))[0], [len(sides[0])])
        x, y = np.nonzero((100 * both >= percent * (sizes[0][:, None] + sizes[1] - both))
                          & (roots[0][:, None] != roots[1]))
        return pd.DataFrame({"a": sides[0]["class"].to_numpy()[x], "b": sides[1]["class"].to_numpy()[y]})
    return run


def _large_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components of large buckets: classes outside a main component against all."""
    def parts(rows: Column, elements: Column) -> Column:
        return F.ceil(F.greatest(rows / TILE, elements / TILE_ELEMENTS)).cast("int")

    def part(of: str) -> Column:
        return F.pmod(F.xxhash64("class"), F.col(of)).cast("int")

    def every(of: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(of) - 1))

    outside = F.col("outside").cast("int")
    dealt = members.join(members.groupBy("bucket").agg(
        parts(F.sum(outside), F.sum(outside * F.col("size"))).alias("down"),
        parts(F.count("*"), F.sum("size")).alias("across")), "bucket")
    asking = dealt.filter("outside").select(
        "bucket", part("down").alias("i"), every("across").alias("j"), F.lit(True).alias("asks"), "class", "root")
    asked = dealt.select(
        "bucket", every("down").alias("i"), part("across").alias("j"), F.lit(False).alias("asks"), "class", "root")
    return asking.unionByName(asked).join(sets, "class").groupBy("bucket", "i", "j").applyInPandas(
        _tile_links(percent), "a binary, b binary").distinct()


def _with_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    return members.join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn(
        "root", F.coalesce("root", "class"))


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: doc_id, n_shingles, component_id (the
    smallest doc_id reachable) and kept (whether that is the document itself).
    A document without words is linked with nothing.  Repeated rows are equal
    documents: they get the same result.  A document without doc_id is named by the
    others of its group; without others it is kept.
    """
    # As a nullable integer doc_id would turn into floating point in pandas.
    named = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    sketches = stored(named.mapInPandas(_sketch, SKETCH).withColumn("doc_id", F.col("doc_id").cast("bigint")),
                      "near-sketches")
    classes = sketches.filter("n_shingles > 0").groupBy("class").agg(
        F.min("doc_id").alias("first"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"))
    keyed = stored(classes.select("class", "size", F.explode("bands").alias("bucket")), "near-bands")
    shared = keyed.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    members = stored(keyed.join(shared, "bucket"), "near-members")
    fame = members.groupBy("class").agg(F.sum("n").alias("fame"))
    members = members.join(fame, "class")

    wanted = fame.join(classes.select("class", F.col("first").alias("doc_id")), "class").select("doc_id")
    texts = docs.select("doc_id", "text").join(wanted.distinct(), "doc_id").select("text")
    # A join never finds texts without doc_id, and as one key they would all meet in one task.
    texts = texts.unionByName(docs.filter("doc_id IS NULL").select("text"))
    sets = stored(texts.mapInPandas(_sets, "class binary, shingles binary").dropDuplicates(["class"]), "near-sets")

    # Everyone meets the most common member of each bucket.
    top = members.groupBy("bucket").agg(F.max(F.struct("fame", "class")).alias("top"))
    met = stored(members.join(top, "bucket").filter("class != top.class")
                 .select(_ordered("class", "top.class").alias("pair")).select("pair.*").distinct(), "near-pairs")
    links = stored(_confirmed(met, sets, percent), "near-links")

    # Only buckets that still hold several components go on.
    rest = stored(_open(_with_roots(members.drop("n", "fame"), connected_components(links))), "near-members")
    pairs = _small_pairs(rest.filter(F.col("n") <= SMALL)).join(met, ["a", "b"], "left_anti")
    links = links.unionByName(stored(_confirmed(pairs, sets, percent), "near-links")).unionByName(
        stored(_large_links(rest.filter(F.col("n") > SMALL), sets, percent), "near-links"))

    # Components of classes, named by their smallest document.
    roots = connected_components(links).withColumnRenamed("node", "class")
    rows = sketches.drop("bands").join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))
    named = rows.filter("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (rows.join(named, "root", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                        .otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
