"""Shards of nearly equal size through a fixed number of virtual slots.

A document belongs to one of SLOTS slots for good, by a hash of its id.  A small table maps the slots
to shards.  When shards are added, removed or out of balance, only that table is edited: a new version
of it moves the fewest slots that even the shards out, and all other documents stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.llm.tables import written
from estatelens.session import run_dir

#: Virtual slots.  A map has one row for each, so it may be broadcast at any size of the corpus.
SLOTS = 4096
#: How far a shard may exceed an even share, in parts of it, before an edited map takes slots from it.
TOLERANCE = 0.01


def with_slots(documents: DataFrame) -> DataFrame:
    """doc_id, size (UTF-8 bytes of the text plus 1; null: 1), text_crc32 (null: of an empty text) and virtual_slot."""
    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", (F.octet_length(text) + F.lit(1).cast("bigint")).alias("size"), F.crc32(text).alias("text_crc32"),
                            F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).cast("int").alias("virtual_slot"))


def slot_sizes(slotted: DataFrame) -> DataFrame:
    """size and n_documents of every virtual slot, empty ones included."""
    used = slotted.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n_documents"))
    every = slotted.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(used, "virtual_slot", "left").fillna(0, ["size", "n_documents"])


def _dealt_to_smallest(free: Column, loads: Column) -> Column:
    """Give slots, the largest first, to the shard that has least so far: an array of virtual_slot and shard."""
    start = F.struct(loads.alias("loads"), F.array().cast("array<struct<virtual_slot:int,shard:int>>").alias("placed"))

    def deal(state: Column, slot: Column) -> Column:
        smallest = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        grown = F.transform(state["loads"], lambda load, shard: F.when(shard == smallest, load + slot["size"]).otherwise(load))
        place = F.array(F.struct(slot["virtual_slot"].alias("virtual_slot"), smallest.alias("shard")))
        return F.struct(grown.alias("loads"), F.concat(state["placed"], place.cast("array<struct<virtual_slot:int,shard:int>>")).alias("placed"))

    return F.aggregate(F.sort_array(free, asc=False), start, deal)["placed"]


def slot_map(sizes: DataFrame, n_shards: int, previous: DataFrame | None = None) -> DataFrame:
    """Map every slot to one of n_shards shards of nearly equal size: version, virtual_slot, shard.

    With a previous map, a slot moves only if its shard no longer exists or exceeds an even share of all
    sizes by more than TOLERANCE.  The largest slots of a shard stay first.
    """
    version, shard = F.lit(1), F.lit(None).cast("int")
    if previous is not None:
        sizes = sizes.join(F.broadcast(previous.select("virtual_slot", "version", "shard")), "virtual_slot")
        version, shard = F.max("version") + 1, F.when(F.col("shard") < n_shards, F.col("shard"))
    in_shard = Window.partitionBy("old").orderBy(F.col("size").desc(), "virtual_slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    even = F.sum("size").over(Window.partitionBy()) / n_shards * (1 + TOLERANCE)
    kept = (sizes.withColumn("old", shard).withColumn("kept", F.col("old").isNotNull() & (F.sum("size").over(in_shard) <= even)))
    loads = F.array(*(F.coalesce(F.sum(F.when(F.col("kept") & (F.col("old") == i), F.col("size"))), F.lit(0)) for i in range(n_shards)))
    staying = F.collect_list(F.when(F.col("kept"), F.struct("virtual_slot", F.col("old").alias("shard"))))
    free = F.collect_list(F.when(~F.col("kept"), F.struct("size", "virtual_slot")))
    folded = kept.agg(version.cast("int").alias("version"), loads.alias("loads"), staying.alias("staying"), free.alias("free"))
    moved = _dealt_to_smallest(F.col("free"), F.col("loads"))
    return folded.select("version", F.inline(F.concat(F.col("staying").cast("array<struct<virtual_slot:int,shard:int>>"), moved)))


def save_slot_map(new: DataFrame, path: str) -> None:
    """Add a version of the map to the table at path; earlier versions stay."""
    new.coalesce(1).write.mode("append").parquet(path)


def saved_slot_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The given version of the map at path, or its latest."""
    saved = spark.read.parquet(path)
    wanted = saved.agg(F.max("version")).first()[0] if version is None else version
    return saved.where(F.col("version") == wanted)


def shard_places(slotted: DataFrame, sizes: DataFrame, placed: DataFrame) -> DataFrame:
    """The shard of every document and its slot there, gapless from 0: the columns of with_slots, shard and slot.

    Documents are numbered within their virtual slots, and these one after another within their shard, so
    no task orders a whole shard.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.join(sizes, "virtual_slot").select("virtual_slot", "shard", F.coalesce(F.sum("n_documents").over(before), F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id")) - 1
    return (slotted.withColumn("number", number).join(F.broadcast(starts), "virtual_slot")
            .select(*slotted.columns, "shard", (F.col("start") + F.col("number")).alias("slot")))


def sharded_documents(documents: DataFrame, placed: DataFrame) -> DataFrame:
    """The documents with all their columns and their shard, by a saved map; an own column named shard gives way to it."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).cast("int")
    shards = F.broadcast(placed.select(F.col("virtual_slot").alias("_mapped_slot"), F.col("shard").alias("_mapped_shard")))
    joined = documents.join(shards, slot == F.col("_mapped_slot"))
    return joined.select(*(documents[c] for c in documents.columns if c != "shard"), F.col("_mapped_shard").alias("shard"))


def document_shards(documents: DataFrame, n_shards: int, map_path: str | None = None) -> DataFrame:
    """Put all documents into shards 0 to n_shards - 1 of nearly equal bytes, and save the map that does so.

    documents needs a unique, non-null integer doc_id and text; other columns are ignored.  A null text has
    no bytes, and every document counts one byte more than its text, so that empty ones spread too.  Sizes
    are as even as the largest documents allow.  An empty table gives an empty result.  Returns doc_id,
    size, text_crc32, virtual_slot, shard and slot.  The map goes to map_path, unless given a new folder in
    the session's shared location.
    """
    slotted = written(with_slots(documents), "document-slots")
    sizes = written(slot_sizes(slotted), "slot-sizes")
    path = map_path or run_dir(documents.sparkSession, "slot-map")
    save_slot_map(slot_map(sizes, n_shards), path)
    return shard_places(slotted, sizes, saved_slot_map(documents.sparkSession, path))


def sharding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    placed = document_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), n_shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
