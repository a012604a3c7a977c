"""Sharding through a lookup table that the shards fill in turn.

Every shard has its own preference order over the slots of a prime-sized
table.  The shards take turns, each claiming the first slot of its order that
is still free, until the table is full.  All shards then own nearly the same
number of slots, and adding or removing one moves few rows.  A row hashes to a
slot, and the broadcast table names the shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.tables import free_name

PART_BYTES = 128 * 2**20  # text that one task writes
SLOTS = 65_537  # a prime; at least a hundred times the number of shards keeps them even


def is_prime(n: int) -> bool:
    return n > 1 and all(n % k for k in range(2, int(n ** 0.5) + 1))


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """For each slot, the position in ``shards`` of the shard that owns it."""
    if not is_prime(slots):
        raise ValueError(f"the number of slots must be prime, not {slots}")
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("give distinct shard names, at least one and at most one per slot")
    wanted, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        wanted.append(int.from_bytes(digest[:8], "big") % slots)
        # A step from 1 to slots - 1 visits every slot, as slots is prime.
        step.append(int.from_bytes(digest[8:16], "big") % max(slots - 1, 1) + 1)
    owner = [-1] * slots
    free = slots
    while free:
        for shard in range(len(shards)):
            slot = wanted[shard]
            while owner[slot] >= 0:
                slot = (slot + step[shard]) % slots
            owner[slot] = shard
            wanted[shard] = (slot + step[shard]) % slots
            free -= 1
            if not free:
                break
    return owner


def assign_shards(rows: DataFrame, keys: Sequence[str], shards: Sequence[str],
                  slots: int = SLOTS) -> DataFrame:
    """``rows`` with the columns ``slot`` and ``shard`` (position in ``shards``).

    Equal keys share a shard; NULL counts as a value of its own.  Input columns
    named ``slot`` or ``shard`` are replaced.  An empty table stays empty.
    """
    spark = rows.sparkSession
    # NULL and a missing value hash alike, so each key also says whether it is NULL.
    parts = [part for k in keys for part in (rows[k].isNull(), rows[k])]
    here = free_name(rows, "_slot")
    table = spark.createDataFrame(list(enumerate(fill_slots(shards, slots))),
                                  f"{here} int, _shard int")
    placed = rows.withColumn(here, F.pmod(F.xxhash64(*parts), F.lit(slots)).cast("int"))
    shard = free_name(placed, "_owner")
    # The table has exactly ``slots`` rows, so it is always small enough to broadcast.
    placed = placed.join(F.broadcast(table.withColumnRenamed("_shard", shard)), here)
    kept = [c for c in rows.columns if c.lower() not in ("slot", "shard")]
    return placed.select(*[F.col(f"`{c}`") for c in kept],
                         F.col(here).alias("slot"), F.col(shard).alias("shard"))


def parts_per_shard(docs: DataFrame, shards: int, part_bytes: int = PART_BYTES) -> int:
    """Parts to cut each shard into, so that one holds about ``part_bytes`` of ``text``."""
    total = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return max(1, -(-total // (shards * part_bytes)))


def gather_shards(placed: DataFrame, shards: int, parts: int = 1, seed: int = 1) -> DataFrame:
    """Move each shard's rows into ``parts`` partitions, so that a write gives as many files per shard.

    The rows of a shard are shuffled by seeded random numbers.  Each row draws its
    own, so repeats of a document do not stay side by side.
    """
    order = free_name(placed, "_order")
    part = F.col("shard") * parts + F.floor(F.col(order) * parts).cast("int")
    return (placed.withColumn(order, F.rand(seed)).repartitionById(shards * parts, part)
            .sortWithinPartitions(order).drop(order))
