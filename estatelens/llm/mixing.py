"""Mixing of sources to target weights, in words, by fixed-length blocks.

The words of a source, its documents end to end, form blocks of equal length.  The mix takes as many
blocks of each source as its target asks for and draws an output shard for each.  Which block a draw
gets follows a pseudorandom permutation of the source's block numbers, passed through again when it is
used up: no block is taken twice before all others are taken once.  Blocks that follow each other in a
document stay together, in the shard drawn for the first of them, so a source's passages spread over
the shards as a multinomial draw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.llm.tables import written

#: Longest block, and the fewest blocks of a source that has at least as many words.
BLOCK_WORDS, LEAST_BLOCKS = 128, 64
#: Blocks per output shard on average, and draws that one task makes at once.
SHARD_BLOCKS, DRAWS = 8192, 4096
#: Documents per bucket of the distributed running sums.
BUCKET_ROWS = 4096
#: Rounds of the permutation, and widths of the grid of block numbers that are tried for it.
ROUNDS, WIDTHS = 4, 64
WORD = r"[^\x20\x09-\x0D]+"


def _sizes(documents: DataFrame) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    return written(documents.select("doc_id", "source", size.alias("size")), "mix-sizes")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Words to take from each source: share of all words, split by weight, at most `most` times its size.

    The excess over that limit goes to the other sources by weight until none is above.  With sources in
    order of limit over weight, the common level per unit of weight is the highest that any prefix of
    limited sources leaves to the rest.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_per_weight", "source_no")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.col("source_no"), F.lit(len(weights))) + 1).cast("int"))
    limited = (sources.withColumn("source_no", F.row_number().over(order) - 1)
               .withColumn("weight", weight)
               .withColumn("limit", most * F.col("source_size"))
               .withColumn("limit_per_weight", F.col("limit") / F.col("weight")))
    before, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    return (limited.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source_no", "source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def _with_blocks(sources: DataFrame) -> DataFrame:
    """Adds the block length, the number of blocks, the grid that holds their numbers and the places to draw from it.

    The grid has the width, about the square root of the number of blocks, that leaves fewest places unused.
    """
    words = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.expr(f"source_size div {LEAST_BLOCKS}")))
    widest = F.ceil(F.sqrt("n_blocks"))
    grids = F.transform(F.sequence(F.greatest(F.least(F.lit(2), widest), widest - WIDTHS + 1), widest),
                        lambda width: F.struct((F.ceil(F.col("n_blocks") / width) * width).alias("n_places"), (-width).alias("narrow")))
    return (sources.where("source_size > 0").withColumn("block_words", words.cast("bigint"))
            .withColumn("n_blocks", F.ceil(F.col("source_size") / F.col("block_words"))).withColumn("grid", F.array_min(grids))
            .withColumn("n_places", F.col("grid.n_places")).withColumn("width", -F.col("grid.narrow")).drop("grid")
            .withColumn("n_draws", F.round(F.col("target") * F.col("n_places") / F.col("source_size")).cast("bigint")))


def _draws(sources: DataFrame, seed: int) -> DataFrame:
    """One row per place to draw: source_no, block, epoch (earlier passes through the source) and shard.

    Unused places of the grid have numbers that no block has.
    """
    shards = F.greatest(F.lit(1), F.ceil(F.sum("n_draws").over(Window.partitionBy()) / SHARD_BLOCKS))
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a row here stands for many draws
    batches = (sources.where("n_draws > 0").withColumn("n_shards", shards.cast("bigint"))
               .withColumn("batch", F.explode(F.expr(f"sequence(0, (n_draws - 1) div {DRAWS})"))).repartition(tasks, "source_no", "batch"))
    last = F.least(F.col("n_draws"), (F.col("batch") + 1) * DRAWS) - 1
    draws = (batches.withColumn("draw", F.explode(F.sequence(F.col("batch") * DRAWS, last))).withColumn("epoch", F.expr("draw div n_places"))
             .withColumn("height", F.expr("n_places div width")))

    def shifted(at: Column, i: Column) -> Column:
        # Each coordinate moves by a hash of the other, which can be undone: no two draws of a pass meet.
        column = (at["column"] + F.pmod(F.xxhash64(F.lit(seed), i, "source", "epoch", at["row"]), F.col("width"))) % F.col("width")
        row = (at["row"] + F.pmod(F.xxhash64(F.lit(seed + 2), i, "source", "epoch", column), F.col("height"))) % F.col("height")
        return F.struct(column.alias("column"), row.alias("row"))

    start = F.struct(F.expr("(draw % n_places) div height").alias("column"), F.expr("(draw % n_places) % height").alias("row"))
    place = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, shifted, lambda at: at["column"] * F.col("height") + at["row"])
    return draws.select("source_no", place.alias("block"), "epoch", F.pmod(F.xxhash64(F.lit(seed + 1), "source", "draw"), F.col("n_shards")).alias("shard"))


def _starts(sizes: DataFrame) -> DataFrame:
    """Adds the number of words before each document in its source.

    Running sums within buckets and over buckets, so that no task orders a whole source.
    """
    buckets = max(1, -(-sizes.count() // BUCKET_ROWS))
    dealt = sizes.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    within = Window.partitionBy("source", "bucket").orderBy("doc_id")
    over = Window.partitionBy("source").orderBy("bucket")
    totals = dealt.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    totals = totals.select(F.col("source").alias("own"), F.col("bucket").alias("own_bucket"), (F.sum("bucket_size").over(over) - F.col("bucket_size")).alias("before"))
    summed = dealt.withColumn("start", F.sum("size").over(within) - F.col("size"))
    return (summed.join(totals, F.col("source").eqNullSafe(F.col("own")) & (F.col("bucket") == F.col("own_bucket")))
            .select("doc_id", "source", "size", (F.col("start") + F.col("before")).alias("start")))


def mixed_pieces(sizes: DataFrame, targets: DataFrame, seed: int = 7) -> DataFrame:
    """The mix as pieces of documents: shard, epoch, doc_id, first_word (from 0 in its document), n_words."""
    sources = _with_blocks(targets)
    placed = _starts(sizes).where("size > 0").join(
        sources.select(F.col("source").alias("own"), "source_no", "block_words"), F.col("source").eqNullSafe(F.col("own")))
    blocks = placed.withColumn("block", F.explode(F.expr("sequence(start div block_words, (start + size - 1) div block_words)")))
    first = F.greatest(F.col("start"), F.col("block") * F.col("block_words"))
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * F.col("block_words"))
    pieces = blocks.select("source_no", "block", "doc_id", (first - F.col("start")).alias("first_word"), (end - first).alias("n_words"))
    # Both sides grow with the corpus, which their estimated sizes don't show.
    return pieces.join(_draws(sources, seed).hint("merge"), ["source_no", "block"]).select("shard", "epoch", "doc_id", "first_word", "n_words")


def _passages(pieces: DataFrame) -> DataFrame:
    """Per document and pass, the unbroken passages taken: doc_id, epoch and passages of first_word, n_words and shard."""
    before = Window.partitionBy("doc_id", "epoch").orderBy("first_word").rowsBetween(Window.unboundedPreceding, -1)
    # Words left out before a piece: the same throughout an unbroken passage, and more after every gap.
    left_out = F.col("first_word") - F.coalesce(F.sum("n_words").over(before), F.lit(0))
    unbroken = (pieces.withColumn("left_out", left_out).groupBy("doc_id", "epoch", "left_out")
                .agg(F.min("first_word").alias("first_word"), F.sum("n_words").alias("n_words"), F.min_by("shard", "first_word").alias("shard")))
    return unbroken.groupBy("doc_id", "epoch").agg(F.collect_list(F.struct("first_word", "n_words", "shard")).alias("passages"))


def mixed_documents(documents: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The documents as the mix takes them, with all their columns, laid out by output shard.

    Each pass through a source that takes all of a document gives it whole and unchanged.  One that takes
    only some of its blocks gives a row for each unbroken passage, so no text skips words of its document.
    documents needs a unique, non-null integer doc_id, source and text; n_chars, if there, is set anew.
    Documents without words are not taken.  The rows of a shard lie together in one partition, in random order.
    """
    sizes = _sizes(documents)
    pieces = mixed_pieces(sizes, written(source_targets(sizes, weights, share, most), "mix-targets"))
    taken = _passages(pieces).select(F.col("doc_id").alias("_id"), F.col("passages").alias("_passages"))
    joined = documents.select(F.struct("*").alias("_document")).join(taken, F.col("_document.doc_id") == F.col("_id"))
    own = F.col("_document.text")
    words = F.regexp_extract_all(own, F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))

    def part(passage: Column) -> Column:
        text = F.concat_ws("", F.slice(F.col("_words"), passage["first_word"].cast("int") + 1, passage["n_words"].cast("int")))
        return F.struct(passage["shard"].alias("shard"), text.alias("text"))

    whole = F.regexp_count(own, F.lit(WORD)) == F.col("_passages")[0]["n_words"]
    unchanged = F.array(F.struct(F.col("_passages")[0]["shard"].alias("shard"), own.alias("text")))
    texts = F.when(F.col("_words").isNull(), unchanged).otherwise(F.transform("_passages", part))
    mixed = (joined.withColumn("_words", F.when(~whole, words)).select("_document", F.inline(texts).alias("_shard", "_text"))
             .repartition("_shard").sortWithinPartitions("_shard", F.xxhash64("_document.doc_id", "_text")))
    columns = {c: F.col(f"_document.`{c}`") for c in documents.columns} | {"text": F.col("_text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("_text").cast(documents.schema["n_chars"].dataType)
    return mixed.select(*(column.alias(c) for c, column in columns.items()))


def mixed_words(documents: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How many words the mix takes of each document.

    documents needs a unique, non-null integer doc_id, source and text (null: no words); other columns
    are ignored.  weights go to the sources by code point, null last, and repeat.  Returns doc_id, size,
    source_size, target (words to take from the source) and taken, at most `most` times the size.
    Reruns over the same documents agree.
    """
    sizes = _sizes(documents)
    targets = written(source_targets(sizes, weights, share, most), "mix-targets")
    taken = mixed_pieces(sizes, targets).groupBy(F.col("doc_id").alias("taken_id")).agg(F.sum("n_words").alias("taken"))
    own = targets.select(F.col("source").alias("own"), "source_size", "target")
    return (sizes.join(own, F.col("source").eqNullSafe(F.col("own"))).join(taken, F.col("doc_id") == F.col("taken_id"), "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document when sources weigh 3, 1, 2 and so on and share 150% of all words."""
    return mixed_words(spark.read.parquet(f"{data_dir}/documents.parquet"), [3, 1, 2], share=1.5, most=2.0)
