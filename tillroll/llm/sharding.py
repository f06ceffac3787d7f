"""Sharding by fixed virtual slots.

Documents are hashed into a fixed number of slots, far more than there are shards. A small
table maps slots to shards; documents never move between slots, and rebalancing only edits
the map. Each edit is stored as a new version, so readers of an older one stay consistent.

Only the per-slot totals (at most ``N_SLOTS`` rows) reach the driver, where the map is
edited; everything else is DataFrame operations.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.staging import stage

N_SLOTS = 4096
#: Bytes each record takes besides its text.
RECORD_BYTES = 8


def even_map(n_shards: int, n_slots: int = N_SLOTS) -> list[int]:
    """First version of a map: slots dealt out in turn."""
    return [slot % n_shards for slot in range(n_slots)]


def rebalance(shards: list[int], sizes: dict[int, int], n_shards: int) -> list[int]:
    """Edit a slot-to-shard map so that shards get nearly equal sizes.

    Moves one slot at a time from the fullest shard to the emptiest, the one that evens them
    out best, for as long as a move brings them closer. Slots of removed shards are dealt out
    first.
    """
    shards = [s if s < n_shards else i % n_shards for i, s in enumerate(shards)]
    load, slots = [0] * n_shards, [set() for _ in range(n_shards)]
    for slot, size in sizes.items():
        load[shards[slot]] += size
        slots[shards[slot]].add(slot)
    while True:
        full, empty = load.index(max(load)), load.index(min(load))
        gap = load[full] - load[empty]
        movable = [s for s in slots[full] if 0 < sizes[s] < gap]
        if not movable:
            return shards
        slot = min(movable, key=lambda s: (abs(2 * sizes[s] - gap), s))
        slots[full].remove(slot)
        slots[empty].add(slot)
        load[full] -= sizes[slot]
        load[empty] += sizes[slot]
        shards[slot] = empty


def read_slot_map(spark: SparkSession, path: str, version: int | None = None) -> tuple[int, list[int]]:
    """Version number and shard of every slot, of the latest or a given version."""
    table = spark.read.parquet(path)
    version = table.agg(F.max("version")).first()[0] if version is None else version
    rows = table.where(F.col("version") == version).orderBy("slot").collect()
    return version, [r.shard for r in rows]


def slot_map_table(spark: SparkSession, version: int, shards: list[int], starts: list[int] | None = None) -> DataFrame:
    """A map as a table: ``version``, ``slot``, ``shard`` and the ``start`` of the slot in its shard."""
    entries = [{"shard": shard, "start": start} for shard, start in zip(shards, starts or [0] * len(shards))]
    parsed = F.from_json(F.lit(json.dumps(entries)), "array<struct<shard: int, start: long>>")
    return spark.range(1).select(F.posexplode(parsed).alias("slot", "e")).select(F.lit(version).alias("version"), "slot", "e.*")


def shard_documents(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text", *,
                    map_path: str | None = None, n_slots: int = N_SLOTS) -> DataFrame:
    """Put every document into a shard so that shards have nearly equal bytes.

    Documents are hashed by id and text, so NULL ids and many copies of one text still spread
    over the slots as far as ids differ. A NULL text has no bytes. No shard stays empty unless
    there are fewer filled slots than shards.

    :param map_path: folder of a versioned slot map; its latest version is edited and the
        result appended as a new version. Without it the map starts even.
    :returns: the columns of ``docs`` (minus those of the same names), ``size`` in bytes,
        ``virtual_slot``, ``shard``, and ``slot``: the place in the shard, without gaps from 0
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + RECORD_BYTES
    virtual = F.pmod(F.xxhash64(id_col, text_col), F.lit(n_slots)).cast("int")
    own = [F.col(f"`{c}`") for c in docs.columns if c not in ("size", "virtual_slot", "shard", "slot")]
    placed = docs.select(*own, size.alias("size"), virtual.alias("virtual_slot"), F.xxhash64(id_col, text_col).alias("_place_in_slot"))

    totals = placed.groupBy("virtual_slot").agg(F.count("*").alias("n"), F.sum("size").alias("size")).collect()
    version, before = read_slot_map(spark, map_path) if map_path and _exists(spark, map_path) else (0, even_map(n_shards, n_slots))
    shards = rebalance(before, {r.virtual_slot: r["size"] for r in totals}, n_shards)
    counts, filled, starts = {r.virtual_slot: r.n for r in totals}, [0] * n_shards, []
    for slot, shard in enumerate(shards):
        starts.append(filled[shard])
        filled[shard] += counts.get(slot, 0)
    table = slot_map_table(spark, version + 1, shards, starts)
    if map_path:
        table.drop("start").coalesce(1).write.mode("append").parquet(map_path)
    where = stage(table).select(F.col("slot").alias("virtual_slot"), "shard", "start")

    order = Window.partitionBy("virtual_slot").orderBy("_place_in_slot", id_col)
    place = F.col("start") + F.row_number().over(order) - 1
    # The map has n_slots rows.
    return placed.join(F.broadcast(where), "virtual_slot").select(
        *own, "size", "virtual_slot", "shard", place.alias("slot")
    )


def _exists(spark: SparkSession, path: str) -> bool:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)
