"""Documents whose sets of word shingles are similar, by parity sketches.

Every set has a bit sketch: each shingle flips one bit, so the number of bits in which two sketches differ
is at most the symmetric difference of the sets, and pairs that differ in too many bits are no candidates.
To find candidates without comparing all pairs, a set is also dealt by hash into K chunks, and each chunk keeps the exclusive or of its shingles'
hashes.  One shingle more or less changes one chunk.  Two sets of similar size and enough overlap differ
by fewer than K shingles, where K follows from the size band, so they agree in at least one chunk.  Sets
are joined on whole chunks, filtered by their bit sketches and verified on the shingles themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm import blocks
from estatelens.llm.components import components
from estatelens.llm.tables import written
from estatelens.llm.text_arrays import LOWER, Words, mix, pieces, utf8, window_hashes

#: Length of the bit sketches in 64-bit words.
SKETCH_WORDS = 16
#: Sets with few chunks are sketched several times, until they have so many.
LEAST_CHUNKS = 64
#: Documents per part of the range of chunk keys.
PART_ROWS = 8192
#: A chunk that more sets than this share is a crowd, whose sets are not all compared in pairs.
CROWD = 32

_EDGES = [1]
while _EDGES[-1] < 1 << 40:
    _EDGES.append(max(_EDGES[-1] + 1, _EDGES[-1] * 3 // 2))
#: Smallest set size of each size band.
BANDS = np.array(_EDGES)


class _Sets:
    """The distinct shingles of a run of texts, ordered by text."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        data, offsets = utf8(texts)
        words = Words(LOWER[data], offsets)
        short = np.flatnonzero((words.counts > 0) & (words.counts < shingle_words))
        starts = np.concatenate([words.windows(shingle_words), words.first[short]])
        sizes = np.concatenate([np.full(len(starts) - len(short), shingle_words), words.counts[short]])
        hashes, row = window_hashes(words.hashes(), starts, sizes), words.row[starts]
        order = np.lexsort((hashes, row))
        hashes, row = hashes[order], row[order]
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1]))[: len(row)]
        self.hashes, self.row = hashes[new], row[new]
        self.first = np.searchsorted(self.row, np.arange(len(texts) + 1))
        self.sizes = np.diff(self.first)
        sums = np.append(np.uint64(0), np.cumsum(mix(self.hashes ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64))
        #: One id for equal sets; 0 for empty ones.
        self.ids = np.where(self.sizes > 0, mix(sums[self.first[1:]] - sums[self.first[:-1]] + self.sizes.astype(np.uint64)) | np.uint64(1), np.uint64(0)).view(np.int64)

    def sketches(self) -> np.ndarray:
        """The bit sketches of all sets, end to end."""
        bits = mix(self.hashes + np.uint64(0xA0761D6478BD642F))
        sketch = np.zeros(len(self.sizes) * SKETCH_WORDS, np.uint64)
        word = self.row * SKETCH_WORDS + (bits >> np.uint64(32)).astype(np.int64) % SKETCH_WORDS
        np.bitwise_xor.at(sketch, word, np.uint64(1) << (bits & np.uint64(63)))
        return sketch.view(np.int64)

    def chunk_keys(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys of all chunks that hold a shingle, and the set that each belongs to (ids, repeated)."""
        keys, owners = [], []
        own = np.searchsorted(BANDS, self.sizes, side="right") - 1
        # A smaller partner may lie in the band below; both then use that band's chunks.
        below = np.searchsorted(BANDS, -(-self.sizes * percent // 100), side="right") - 1
        for band, wanted in ((own, self.sizes > 0), (below, (self.sizes > 0) & (below < own))):
            largest = BANDS[np.maximum(band, 0) + 1] - 1
            # Two linked sets of this band differ by fewer shingles than this.
            chunks = 2 * largest * (100 - percent) // (100 + percent) + 1
            sketches = np.where(chunks > 1, -(-LEAST_CHUNKS // chunks), 1)
            for sketch in range(int(sketches[wanted].max(initial=0))):
                rows = np.flatnonzero(wanted & (sketches > sketch))
                place = np.zeros(len(self.sizes) + 1, np.int64)
                place[rows + 1] = chunks[rows]
                place = np.cumsum(place)
                member = np.isin(self.row, rows) if len(rows) < len(self.sizes) else np.ones(len(self.row), bool)
                hashes, row = mix(self.hashes[member] + np.uint64(sketch)), self.row[member]
                slot = place[row] + ((hashes >> np.uint64(32)) * chunks[row].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
                parity = np.zeros(place[-1], np.uint64)
                np.bitwise_xor.at(parity, slot, hashes)
                filled = np.bincount(slot, minlength=place[-1])
                row = np.repeat(rows, chunks[rows])
                held = filled > 0
                row, number = row[held], (np.arange(place[-1]) - place[row])[held]
                scheme = mix((band[row] * 1024 + sketch).astype(np.uint64) << np.uint64(32) ^ number.astype(np.uint64))
                keys.append(mix(parity[held] ^ scheme))
                owners.append(self.ids[row])
        return np.concatenate([np.zeros(0, np.uint64), *keys]), np.concatenate([np.zeros(0, np.int64), *owners])


def _shingle_sets(documents: DataFrame, shingle_words: int) -> DataFrame:
    def rows(batches):
        for batch in pieces(batches):
            sets = _Sets(batch.column("text"), shingle_words)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(sets.sizes), pa.array(sets.ids),
                                               blocks.lists(sets.sketches(), np.arange(batch.num_rows + 1) * SKETCH_WORDS)], ["doc_id", "n_shingles", "set_id", "sketch"])

    return documents.select("doc_id", "text").mapInArrow(rows, "doc_id bigint, n_shingles bigint, set_id bigint, sketch array<bigint>")


def _chunk_members(documents: DataFrame, n_parts: int, shingle_words: int, percent: int) -> DataFrame:
    """Rows (chunk, set_id) for every chunk that two or more different sets have."""

    def requests(batches):
        task = TaskContext.get().partitionId()
        for batch in pieces(batches):
            keys, owners = _Sets(batch.column("text"), shingle_words).chunk_keys(percent)
            order = np.lexsort((owners, keys))
            keys, owners = keys[order], owners[order]
            new = np.append(True, (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1]))[: len(keys)]
            # Within a part, half of a key tells chunks apart well enough: a mistaken pair fails the later checks.
            short = keys[new].astype(np.uint32).view(np.int32)
            yield from blocks.split_by_part(task, keys[new], n_parts, short=short, sets=owners[new]).drop_columns("keys").to_batches()

    def shared(requests: pa.Table) -> pa.Table:
        keys, owners = blocks.flat(requests, "short", "sets")
        order = np.lexsort((owners, keys))
        keys, owners = keys[order], owners[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1]))[: len(keys)]
        keys, owners = keys[new], owners[new]
        same = np.append(keys[1:] == keys[:-1], False)
        same[1:] |= same[:-1].copy()
        part = requests.column("part")[0].as_py() if requests.num_rows else 0
        return pa.table({"chunk": keys[same].astype(np.int64) + (part << 32), "set_id": owners[same]})

    return (documents.select("text").mapInArrow(requests, "part int, block int, short array<int>, sets array<bigint>")
            .groupBy("part").applyInArrow(shared, "chunk bigint, set_id bigint"))


def _can_be_similar(percent: int):
    """Whether sizes and sketches of two sets, n_shingles and sketch against other_size and other_sketch, allow a link."""
    flipped = sum((F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("other_sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    return ((100 * F.least("n_shingles", "other_size") >= percent * F.greatest("n_shingles", "other_size"))
            & ((100 + percent) * flipped <= (100 - percent) * (F.col("n_shingles") + F.col("other_size"))))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose intersection is at least percent of their union."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("own"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("other"))
    common = F.size(F.array_intersect("own", "other")).cast("bigint")
    return (pairs.join(right, "b").join(left, "a").withColumn("common", common)
            .where(100 * F.col("common") >= percent * (F.size("own") + F.size("other") - F.col("common"))).select("a", "b"))


def _near(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sizes and sketches allow a link."""
    own, other = sketches.withColumnRenamed("set_id", "a"), sketches.toDF("b", "other_size", "other_sketch")
    return pairs.join(own, "a").join(other, "b").where(_can_be_similar(percent)).select("a", "b")


def _pairs_in_chunks(members: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of sets of similar size that share a chunk; members has chunk, set_id and n_shingles."""
    other = members.select("chunk", F.col("set_id").alias("b"), F.col("n_shingles").alias("other_size"))
    similar_size = 100 * F.least("n_shingles", "other_size") >= percent * F.greatest("n_shingles", "other_size")
    return members.join(other, "chunk").where((F.col("set_id") < F.col("b")) & similar_size).select(F.col("set_id").alias("a"), "b").distinct()


def _pairs_apart(apart: DataFrame, sketches: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets in different components that may still link; apart has each set_id and its component.

    Sets that share a template agree in chunks without being similar, so chunks alone would compare them all.
    Only shingles that several components hold can be common to such a pair; the others lie *outside*.

    * A set with more shingles outside than a link allows to differ has no partner.
    * The shingles outside of both sets differ too, so at least one of the two has its fair share or less of them.
    * Similar sets share one of their rarest shingles: as many as may differ, and one more.
    """
    shingles = apart.join(full, "set_id").select("set_id", "component", F.explode("shingles").alias("shingle"))
    common = (shingles.groupBy("shingle").agg(F.count("*").alias("holders"), F.min("component").alias("low"), F.max("component").alias("high"))
              .where("low < high").select("shingle", "holders"))
    ranked = shingles.join(common, "shingle").groupBy("set_id", "component").agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("common"))
    ranked = ranked.join(sketches, "set_id").withColumn("outside", F.col("n_shingles") - F.size("common"))
    spare = F.floor(F.col("n_shingles") * (100 - percent) / 100) - F.col("outside")
    keys = written(ranked.where(spare >= 0).select("set_id", "component", "n_shingles", "sketch", "outside",
                                                   F.explode(F.slice("common", F.lit(1), (spare + 1).cast("int"))["shingle"]).alias("shingle")), "rare-shingles")
    other = keys.select("shingle", F.col("set_id").alias("b"), F.col("component").alias("other_component"),
                        F.col("n_shingles").alias("other_size"), F.col("sketch").alias("other_sketch"))
    near = keys.where((100 + percent) * F.col("outside") <= (100 - percent) * F.col("n_shingles"))
    pairs = near.join(other, (near.shingle == other.shingle) & (F.col("component") != F.col("other_component")) & _can_be_similar(percent))
    return pairs.select(F.least("set_id", "b").alias("a"), F.greatest("set_id", "b").alias("b")).distinct()


def similar_documents(documents: DataFrame, shingle_words: int = 4, percent: int = 85) -> DataFrame:
    """Group documents that links of similar shingle sets connect.

    The shingles of a document are its distinct runs of shingle_words words with A-Z in lower case; with
    fewer words, all of them as one.  Two documents link when 100 times the size of the intersection is at
    least percent times that of the union.  A document without words links with nothing.

    documents needs a unique, non-null integer doc_id and a text; other columns are ignored.  Returns
    doc_id, n_shingles and component_id, the smallest doc_id that links reach, the document included.

    Equal sets count as one.  In every group of sets that share a chunk, all are first verified against
    one of them.  Of the sets that stay in different components, those of small groups are compared in pairs,
    those of crowds are joined again, on their rarest shingles.
    """
    sets = written(_shingle_sets(documents, shingle_words), "shingle-sets")
    n_parts = max(1, -(-sets.count() // PART_ROWS))
    members = written(_chunk_members(documents, n_parts, shingle_words, percent), "chunk-members")
    holders = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))

    def shingles(batches):
        for batch in pieces(batches):
            own = _Sets(batch.column("text"), shingle_words)
            yield pa.RecordBatch.from_arrays([batch.column("set_id"), blocks.lists(own.hashes.view(np.int64), own.first)], ["set_id", "shingles"])

    sketches = holders.select("set_id", "n_shingles", "sketch")
    crowds = members.groupBy("chunk").agg(F.count("*").alias("crowd"))
    members = written(members.join(crowds, "chunk").join(sketches.drop("sketch"), "set_id"), "sized-members")

    # The set that shares chunks with most others is the likeliest original of a group of near copies.
    shared = members.groupBy("set_id").agg(F.sum("crowd").alias("shared"))
    centres = members.join(shared, "set_id").groupBy("chunk").agg(F.max(F.struct("shared", "set_id"))["set_id"].alias("a"))
    stars = members.join(centres, "chunk").where("a <> set_id").select("a", F.col("set_id").alias("b")).distinct()
    stars = written(_near(stars, sketches, percent), "stars")
    # With two sets in a chunk, the star is their only pair.
    pairs = written(_near(_pairs_in_chunks(members.where(F.col("crowd").between(3, CROWD)), percent), sketches, percent), "pairs")
    crowded = members.where(F.col("crowd") > CROWD).select("chunk", "set_id")

    def shingles(batches):
        for batch in pieces(batches):
            own = _Sets(batch.column("text"), shingle_words)
            yield pa.RecordBatch.from_arrays([batch.column("set_id"), blocks.lists(own.hashes.view(np.int64), own.first)], ["set_id", "shingles"])

    compared = stars.union(pairs).select(F.explode(F.array("a", "b")).alias("set_id")).union(crowded.select("set_id")).distinct()
    wanted = holders.join(compared, "set_id").select("set_id", "doc_id")
    full = written(documents.select("doc_id", "text").join(wanted.hint("shuffle_hash"), "doc_id").select("set_id", "text")
                   .mapInArrow(shingles, "set_id bigint, shingles array<bigint>"), "shingles")

    linked = written(components(written(_verified(stars, full, percent), "star-links")), "star-components")
    pairs = (pairs.join(linked.toDF("a", "own"), "a", "left").join(linked.toDF("b", "other"), "b", "left")
             .where(F.coalesce("own", "a") != F.coalesce("other", "b")).select("a", "b"))
    placed = crowded.join(linked.toDF("set_id", "component"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    mixed = placed.groupBy("chunk").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = written(placed.join(mixed.select("chunk"), "chunk").select("set_id", "component").distinct(), "apart")
    pairs = written(pairs.union(_pairs_apart(apart, sketches, full, percent)).distinct(), "pairs-apart")
    rest = _verified(pairs, full, percent)
    linked = components(linked.toDF("a", "b").union(rest))

    grouped = sets.join(linked.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn(
        "component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")))
    first = grouped.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(first, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_document_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingles overlap by 85% or more."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=4, percent=85)
