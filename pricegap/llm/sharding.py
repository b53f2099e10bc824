"""Shard records through fixed virtual slots.

A record's hash names one of a few thousand slots, for ever.  A small table
maps slots to shards; it is versioned, and balancing the shards or adding one
edits the map, which moves whole slots and leaves every other record where it
was.  Only the byte counts of the slots (a fixed number of rows) reach the
driver, which edits the map.
"""

from __future__ import annotations

import json
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192
MAP_SCHEMA = "array<struct<version:int,virtual_slot:int,shard:int,first:bigint>>"


def first_map(shards: int, slots: int = SLOTS) -> list[int]:
    """Version 1 of a map: the slots dealt round the shards."""
    return [s % shards for s in range(slots)]


def rebalance(shard_of: list[int], slot_bytes: dict[int, int], shards: int) -> list[int]:
    """Edit a map until no move or swap between the fullest and emptiest shard helps.

    A shard that can't be relieved, since one slot outweighs a fair share, is left
    alone, and the others are evened out among themselves.

    ``shards`` may exceed the number used so far; the new ones fill up from
    the fullest shards.  It may also be smaller: the slots of removed shards are
    dealt round the others first.  Empty slots stay where they are otherwise.
    """
    shard_of = [shard if shard < shards else slot % shards for slot, shard in enumerate(shard_of)]
    held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    for slot, size in slot_bytes.items():
        held[shard_of[slot]].append((size, slot))
    load = [sum(size for size, _ in own) for own in held]
    for own in held:
        own.sort()
    uneven = set(range(shards))
    while len(uneven) > 1:
        full = max(uneven, key=lambda shard: (load[shard], -shard))
        spare = min(uneven, key=lambda shard: (load[shard], shard))
        gap = load[full] - load[spare]
        # Moving ``size`` more bytes than come back narrows the gap if 0 < size < gap.
        best = None
        for back in [(0, -1), *held[spare]]:
            at = bisect_left(held[full], (back[0] + gap // 2, -1))
            for out in held[full][max(0, at - 1):at + 1]:
                moved = out[0] - back[0]
                if 0 < moved < gap and (best is None or abs(2 * moved - gap) < best[0]):
                    best = abs(2 * moved - gap), out, back
            if best and best[0] <= 1:
                break
        if best is None:
            uneven.remove(full)
            continue
        _, out, back = best
        for slot, old, new in ((out, full, spare), (back, spare, full)):
            if slot[1] >= 0:
                held[old].remove(slot)
                held[new].insert(bisect_left(held[new], slot), slot)
                shard_of[slot[1]] = new
        load[full] -= out[0] - back[0]
        load[spare] += out[0] - back[0]
    return shard_of


def with_virtual_slot(records: DataFrame, key: list[str], slots: int = SLOTS) -> DataFrame:
    """Add ``virtual_slot``, the slot that the record's key columns hash to."""
    return records.withColumn("virtual_slot", F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int"))


def map_table(spark: SparkSession, versions: list[list[int]], counts: dict[int, int],
              first_version: int = 1) -> DataFrame:
    """The versioned map as a table: version, virtual_slot, shard, and the first
    position of the slot's records within its shard."""
    rows = []
    for version, shard_of in enumerate(versions, first_version):
        used: dict[int, int] = {}
        for slot, shard in enumerate(shard_of):
            rows.append([version, slot, shard, used.get(shard, 0)])
            used[shard] = used.get(shard, 0) + counts.get(slot, 0)
    names = ("version", "virtual_slot", "shard", "first")
    text = json.dumps([dict(zip(names, r)) for r in rows])
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), MAP_SCHEMA)))


def shard_records(records: DataFrame, shards: int, order: list[str],
                  slots: int = SLOTS, last: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Place records (``virtual_slot``, ``size``, ...) in shards of nearly equal bytes.

    Returns the records with ``shard`` and ``slot`` (position within the shard,
    gapless from 0), and the map table, whose last version is the one applied.
    ``order`` names the columns that order a slot's records.  Shards differ by
    less than one slot's bytes where a single record doesn't exceed that.  An
    empty table gives empty shards.  ``last`` is the map table of an earlier call:
    its last version is edited and the result added as the next, so most records
    stay where they were.
    """
    totals = records.groupBy("virtual_slot").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()  # at most ``slots`` rows
    sizes, counts = {r.virtual_slot: r.bytes for r in totals}, {r.virtual_slot: r.n for r in totals}
    if last is None:
        start, version = first_map(shards, slots), 2
        table = map_table(records.sparkSession, [start, rebalance(start, sizes, shards)], counts)
    else:
        version = last.agg(F.max("version")).first()[0] + 1
        edited = last.filter(F.col("version") == version - 1).orderBy("virtual_slot").collect()  # one row per slot
        table = last.unionByName(map_table(
            records.sparkSession, [rebalance([r.shard for r in edited], sizes, shards)], counts, version))
    current = table.filter(F.col("version") == version).select("virtual_slot", "shard", "first")
    within = Window.partitionBy("virtual_slot").orderBy(*order)
    placed = (records.withColumn("nth", F.row_number().over(within))
              .join(F.broadcast(current), "virtual_slot")  # one row per virtual slot
              .withColumn("slot", F.col("first") + F.col("nth") - 1)
              .drop("first", "nth"))
    return placed, table
