"""Removal of passages that an earlier document already holds, by hashes of windows.

*Anchors.*  In every window of min_words words the short word run with the smallest hash is its
anchor (winnowing), so two documents that share a window also share its anchor.  Only windows whose
anchor occurs in several blocks of documents can repeat across blocks; the others are left out early.

*Windows.*  The hashes of the windows left are grouped to find the smallest doc_id that holds each;
within a block all windows are compared.  A window repeats if a document with a smaller id holds it.
Overlapping windows merge into maximal repeats, none shorter than min_words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm import blocks
from estatelens.llm.text_arrays import Words, covered, utf8, window_hashes, window_minima

#: Blocks per part of the key range: a part then holds about a million anchors.
BLOCKS_PER_PART = 16
REQUEST = "part int, block int, keys array<bigint>"
REPLY = "block int, keys array<bigint>"


def _windows(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of all windows, their hashes, and the hashes of their anchors."""
    hashes, starts = words.hashes(), words.windows(min_words)
    seed = -(-min_words * 2 // 5)
    seeds = window_hashes(hashes, np.arange(max(0, len(words) - seed + 1)), seed)
    anchors = seeds[window_minima(seeds, min_words - seed + 1)[starts]] if len(starts) else seeds[:0]
    return starts, window_hashes(hashes, starts, min_words), anchors


def _block(texts: pa.Table) -> tuple[int, np.ndarray, Words]:
    texts = texts.combine_chunks()
    ids = texts.column("doc_id").to_numpy()
    column = texts.column("text")
    data, offsets = utf8(column.chunk(0) if column.num_chunks else pa.array([], pa.string()))
    return texts.column("block")[0].as_py(), ids, Words(data, offsets)


def repeated_passages(documents: DataFrame, min_words: int = 13, own_space: bool = False) -> DataFrame:
    """Each document without the words that lie in a window of min_words words which also starts in a
    document with a smaller doc_id.

    documents needs a unique, non-null integer doc_id and a text; other columns are ignored.  Returns

    * doc_id, n_words, n_removed (a null or empty text has no words);
    * repeats: the maximal repeats as word positions {start, end}, end exclusive;
    * kept: the remaining words joined by one space, or, with own_space, the text with only the repeats and
      the white space after them cut out (null for a null text).

    Windows are judged on the input, not on what earlier removals leave.  Among equal documents the one
    with the smallest doc_id stays whole.  Hashes of 64 bits stand for the windows.
    """
    texts, n_blocks = blocks.dealt_into_blocks(documents)
    n_parts = -(-n_blocks // BLOCKS_PER_PART)

    def seeds(texts: pa.Table) -> pa.Table:
        block, _, words = _block(texts)
        return blocks.split_by_part(block, np.unique(_windows(words, min_words)[2]), n_parts)

    def shared_seeds(requests: pa.Table) -> pa.Table:
        (keys,) = blocks.flat(requests, "keys")
        distinct, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
        wanted = counts[place] > 1
        return blocks.replies(blocks.blocks_of_keys(requests)[wanted], keys[wanted])

    def extended(texts: pa.Table, shared: pa.Table) -> pa.Table:
        if not texts.num_rows or not shared.num_rows:
            return blocks.split_by_part(0, np.zeros(0, np.uint64), n_parts, docs=np.zeros(0, np.int64))
        block, ids, words = _block(texts)
        starts, windows, anchors = _windows(words, min_words)
        (keys,) = blocks.flat(shared, "keys")
        near = np.isin(anchors.view(np.int64), keys)
        distinct, first, _ = blocks.first_per_key(windows[near], ids[words.row[starts[near]]])
        return blocks.split_by_part(block, distinct, n_parts, docs=first)

    def held_earlier(requests: pa.Table) -> pa.Table:
        keys, docs = blocks.flat(requests, "keys", "docs")
        _, first, place = blocks.first_per_key(keys, docs)
        later = docs > first[place]
        return blocks.replies(blocks.blocks_of_keys(requests)[later], keys[later])

    def without_repeats(texts: pa.Table, earlier: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return _kept(np.zeros(0, np.int64), Words(*utf8(pa.array([], pa.string()))), np.zeros(0, np.int64), min_words, own_space, None)
        _, ids, words = _block(texts)
        starts, windows, _ = _windows(words, min_words)
        owner = ids[words.row[starts]]
        _, first, place = blocks.first_per_key(windows, owner)
        (keys,) = blocks.flat(earlier, "keys")
        repeated = (owner > first[place]) | np.isin(windows.view(np.int64), keys)
        return _kept(ids, words, starts[repeated], min_words, own_space, texts.column("text").is_null())

    by_block = texts.groupBy("block")
    shared = by_block.applyInArrow(seeds, REQUEST).groupBy("part").applyInArrow(shared_seeds, REPLY)
    windows = by_block.cogroup(shared.groupBy("block")).applyInArrow(extended, REQUEST + ", docs array<bigint>")
    earlier = windows.groupBy("part").applyInArrow(held_earlier, REPLY)
    return by_block.cogroup(earlier.groupBy("block")).applyInArrow(
        without_repeats, "doc_id bigint, n_words bigint, n_removed bigint, repeats array<struct<start: bigint, end: bigint>>, kept string")


def _kept(ids: np.ndarray, words: Words, repeated: np.ndarray, min_words: int, own_space: bool, null: pa.Array | None) -> pa.Table:
    removed = covered(len(words), repeated, repeated + min_words)
    change = np.flatnonzero(np.diff(removed, prepend=False, append=False) | np.isin(np.arange(len(words) + 1), words.first))
    inside = np.append(removed, False)[change]
    starts, ends = change[inside], change[1:][inside[:-1]]
    rows = words.row[starts] if len(words) else starts
    first = np.searchsorted(starts, words.first)
    origin = words.first[rows]
    spans = pa.StructArray.from_arrays([pa.array(starts - origin), pa.array(ends - origin)], ["start", "end"])

    if own_space:
        next_word = np.append(words.starts[1:], len(words.data))
        cut_end = np.minimum(next_word, words.offsets[words.row + 1])
        data, within = words.data, ~covered(len(words.data), words.starts[removed], cut_end[removed])
        return _table(ids, words, removed, spans, first, data[within], within, null)
    keep = np.flatnonzero(~removed)
    last = np.diff(words.row[keep], append=-1) != 0
    within = covered(len(words.data), words.starts[keep], words.ends[keep] + ~last)
    blank = covered(len(words.data), words.ends[keep][~last], words.ends[keep][~last] + 1)
    return _table(ids, words, removed, spans, first, np.where(blank, np.uint8(32), words.data)[within], within, null)


def _table(ids, words: Words, removed: np.ndarray, spans: pa.Array, first: np.ndarray, data: np.ndarray, within: np.ndarray, null: pa.Array | None) -> pa.Table:
    offsets = np.append(0, np.cumsum(within))[words.offsets]
    kept = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())
    if null is not None:
        kept = pc.if_else(null.combine_chunks() if isinstance(null, pa.ChunkedArray) else null, pa.scalar(None, pa.string()), kept)
    n_removed = np.diff(np.append(0, np.cumsum(removed))[words.first])
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_words": pa.array(words.counts, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
                     "repeats": pa.ListArray.from_arrays(pa.array(first, pa.int32()), spans), "kept": kept})


def without_repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """The documents, with all their columns, without passages that an earlier document holds.

    The other text stays as it is; n_chars, if there, is set anew.  Documents of which nothing is left are
    dropped.
    """
    cut = repeated_passages(documents, min_words, own_space=True).where("n_removed = 0 OR n_removed < n_words")
    columns = {c: documents[c] for c in documents.columns} | {"text": cut["kept"]}
    if "n_chars" in columns:
        columns["n_chars"] = F.length(cut["kept"]).cast(documents.schema["n_chars"].dataType)
    return documents.join(cut, documents["doc_id"] == cut["doc_id"]).select(*(column.alias(c) for c, column in columns.items()))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document as repeats of 13 words or more, and a digest of what is kept."""
    result = repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), min_words=13)
    return result.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256"))
