"""The prefix trie of conversations, with totals of every subtree by parallel tree contraction.

Conversations that open alike share the work on their common turns.  The trie has a node for every
distinct sequence of leading turns.  Its subtree totals come from contracting it in rounds of joins:

* rake: all leaves give their totals to their parents and go;
* compress: every other node of an unbranched chain gives its share to its parent and goes, and its only
  child moves up to that parent.

Once the root is gone, the nodes that compress took out return in reverse order: each one's total is its
own share plus its child's total.  Rounds grow with the logarithm of the trie's depth, not with its depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.tables import written
from estatelens.operators.sequences import global_positions

WORD = r"[^\x20\x09-\x0D]+"
#: Turns of one conversation that one task runs through at once, and ids that one piece of an id list holds.
CHUNK, IDS = 4096, 4096

KEY = ["depth", "key1", "key2"]
PIECES = "depth bigint, key1 bigint, key2 bigint, first bigint, ids string"
ENDS = "depth bigint, key1 bigint, key2 bigint, ends_sha256 string"


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every leading sequence of turns: conv_id, depth, the sequence's key and its parent's, words of its last turn, is_last.

    A key holds two 64-bit hashes, each the exclusive or of the hashes of all turns with their positions.
    It runs through chunks of a conversation, and then over these, so one of any length spreads over tasks.
    """
    text = F.coalesce("text", F.lit(""))
    said = [F.coalesce("role", F.lit("")), text]
    coded = turns.select("conv_id", "turn", F.xxhash64(F.lit(1), *said).alias("code1"), F.xxhash64(F.lit(2), *said).alias("code2"),
                         F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"))
    placed = global_positions(coded, [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("code1"), F.col("code2")])
    spans = placed.groupBy("conv_id").agg(F.min("_idx").alias("first"), F.count("*").alias("n_turns"))
    steps = (placed.join(spans, "conv_id").withColumn("depth", F.col("_idx") - F.col("first") + 1)
             .select("conv_id", "depth", "words", (F.col("depth") == F.col("n_turns")).alias("is_last"), F.expr(f"(depth - 1) div {CHUNK}").alias("chunk"),
                     *(F.xxhash64("depth", f"code{i}").alias(f"step{i}") for i in (1, 2))))
    totals = steps.groupBy("conv_id", "chunk").agg(*(F.bit_xor(f"step{i}").alias(f"whole{i}") for i in (1, 2)))
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("conv_id", "chunk", *(F.coalesce(F.bit_xor(f"whole{i}").over(earlier), F.lit(0)).alias(f"before{i}") for i in (1, 2)))
    so_far = Window.partitionBy("conv_id", "chunk").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keyed = (steps.withColumns({f"run{i}": F.bit_xor(f"step{i}").over(so_far) for i in (1, 2)}).join(before, ["conv_id", "chunk"])
             .withColumns({f"key{i}": F.col(f"run{i}").bitwiseXOR(F.col(f"before{i}")) for i in (1, 2)}))
    return keyed.select("conv_id", *KEY, *(F.col(f"key{i}").bitwiseXOR(F.col(f"step{i}")).alias(f"parent{i}") for i in (1, 2)), "words", "is_last")


def _nodes(prefixes: DataFrame, conversations: DataFrame) -> DataFrame:
    """All nodes with their key, conv_id (smallest member), parent_conv_id, n_convs and words."""
    inner = prefixes.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("words").alias("words"),
                                       F.min("parent1").alias("parent1"), F.min("parent2").alias("parent2"))
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *(F.lit(0).cast("bigint").alias(c) for c in KEY), "conv_id", "n_convs", F.lit(0).cast("bigint").alias("words"),
        *(F.lit(None).cast("bigint").alias(c) for c in ("parent1", "parent2")))
    nodes = written(inner.unionByName(root), "trie-nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key1").alias("parent1"), F.col("key2").alias("parent2"), F.col("conv_id").alias("parent_conv_id"))
    return written(nodes.join(parents, ["depth", "parent1", "parent2"], "left").drop("parent1", "parent2"), "trie-edges")


def _added(state: DataFrame, given: DataFrame, values: list[str]) -> DataFrame:
    """The state with what children give (parent, gone and the values) added to their parents."""
    sums = given.groupBy(F.col("parent").alias("node")).agg(F.sum("gone").alias("gone"), *(F.sum(v).alias(f"more_{v}") for v in values))
    return (state.join(sums, "node", "left").withColumn("children", F.col("children") - F.coalesce("gone", F.lit(0)))
            .withColumns({v: F.col(v) + F.coalesce(f"more_{v}", F.lit(0)) for v in values}).select(*state.columns))


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """Sums of the given whole-number columns over the subtree of every node, its top included.

    tree has one row per node: node (a struct with its depth), parent (null for a root), children (their
    number) and the values.  Returns node and the totals under the same names.
    """
    columns = ["node", "parent", "children", *values]
    state = written(tree.select(*columns), "trie-state")
    bits = max(1, int(state.agg(F.max("node.depth")).first()[0] or 0).bit_length())
    raked, moved = [], []
    while not state.isEmpty():
        leaves = state.where("children = 0")
        raked.append(leaves.select("node", *values))
        rest = written(_added(state.where("children > 0"), leaves.withColumn("gone", F.lit(1)), values), "trie-raked")

        # Of two neighbours in a chain, only one has the bit while its parent lacks it.  Depths of neighbours
        # differ in some bit, and in their highest such bit the lower node qualifies.
        def has_bit(depth: Column, bit: int = len(moved) % bits) -> Column:
            return F.shiftright(depth, bit).bitwiseAND(F.lit(1)) == 1

        goes = F.coalesce((F.col("children") == 1) & has_bit(F.col("node.depth")) & ~has_bit(F.col("parent.depth")), F.lit(False))
        going = rest.where(goes)
        links = going.select(F.col("node").alias("parent"), F.col("parent").alias("above"), *(F.col(v).alias(f"via_{v}") for v in values))
        stays = _added(rest.where(~goes), going.withColumn("gone", F.lit(0)), values).join(links, "parent", "left")
        state = written(stays.select("node", F.coalesce("above", "parent").alias("parent"), "children", *values,
                                     F.when(F.col("above").isNotNull(), F.col("parent")).alias("via"), *(f"via_{v}" for v in values)), "trie-compressed")
        moved.append(state.where("via IS NOT NULL").select("node", "via", *(f"via_{v}" for v in values)))
        state = state.select(*columns)
    if not raked:
        return tree.select("node", *values)
    totals = reduce(DataFrame.union, raked)
    for links in reversed(moved):
        back = links.join(totals, "node").select(F.col("via").alias("node"), *((F.col(v) + F.col(f"via_{v}")).alias(v) for v in values))
        totals = totals.union(written(back, "trie-expanded"))
    return totals


def _end_digests(ends: DataFrame) -> DataFrame:
    """Per key, the SHA-256 of its conv_ids as decimal numbers in ascending order, joined by commas.

    Ranges of the sorted ids first become strings of up to IDS ids; the digest then runs over these, so
    a node where a great many conversations end costs its task one row for each such string.
    """
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(c).to_numpy() for c in KEY]
            changes = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
            starts = np.union1d(np.append(0, changes), np.arange(0, batch.num_rows, IDS)) if batch.num_rows else np.zeros(0, int)
            ids = batch.column("conv_id").to_numpy()
            texts = [",".join(map(str, ids[a:b].tolist())) for a, b in zip(starts, np.append(starts[1:], len(ids)))]
            yield pa.RecordBatch.from_arrays([*(pa.array(k[starts]) for k in keys), pa.array(ids[starts]), pa.array(texts, pa.string())], [*KEY, "first", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            done = []
            for *own, ids in zip(*(batch.column(c).to_pylist() for c in (*KEY, "ids"))):
                if own == key:
                    digest.update(b",")
                else:
                    if key is not None:
                        done.append((*key, digest.hexdigest()))
                    key, digest = own, hashlib.sha256()
                digest.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip((*KEY, "ends_sha256"), row)) for row in done])
        if key is not None:
            yield pa.RecordBatch.from_pylist([dict(zip((*KEY, "ends_sha256"), (*key, digest.hexdigest())))])

    pieces = ends.repartitionByRange(*KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id").mapInArrow(joined, PIECES)
    return pieces.repartition(*KEY).sortWithinPartitions(*KEY, "first").mapInArrow(digests, ENDS)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct sequence of leading turns, the empty one (the root) included.

    turns needs an integer conv_id that is not null, turn, role and text; other columns are ignored.  Null
    roles and texts count as empty.  Turns go by turn, null first; equal ones in an order that depends on
    their content alone.  Repeated rows are turns of their own.  conversations may name further conv_ids,
    for conversations without turns.  No conversations give no rows.  Returns, per node:

    * conv_id, the smallest of its members (the conversations that begin with it), and depth, its turns;
      both together are unique;
    * parent_conv_id: the conv_id of the node one turn shorter (root: null);
    * n_convs, n_children, and n_leaves, the nodes without children in its subtree;
    * saved_tokens: words that need no second pass if shared turns are worked on once, summed over its
      subtree: (n_convs - 1) times the words of a node's last turn;
    * ends_sha256, over the members that end here: their ids, ascending, joined by commas.
    """
    ids = turns.select("conv_id")
    ids = written((ids if conversations is None else ids.union(conversations.select("conv_id"))).distinct(), "trie-conversations")
    prefixes = written(_prefixes(turns), "trie-prefixes")
    nodes = _nodes(prefixes, ids)
    node = F.struct(F.col("conv_id"), F.col("depth"))
    parent = F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")))
    placed = nodes.select(*KEY, "conv_id", "parent_conv_id", "n_convs", node.alias("node"), parent.alias("parent"),
                          ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    counts = placed.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"))
    placed = written(placed.join(counts, "node", "left").fillna(0, ["children"]).withColumn("n_leaves", (F.col("children") == 0).cast("bigint")), "trie")
    totals = subtree_totals(placed, ["n_leaves", "saved_tokens"])

    turnless = ids.join(prefixes.where("is_last"), "conv_id", "left_anti").select("conv_id", *(F.lit(0).cast("bigint").alias(c) for c in KEY))
    ends = _end_digests(prefixes.where("is_last").select("conv_id", *KEY).unionByName(turnless))
    return (placed.drop("n_leaves", "saved_tokens").join(totals, "node").join(ends, KEY, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.col("children").alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
