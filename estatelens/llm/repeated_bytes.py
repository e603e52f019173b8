"""Removal of byte strings that an earlier document already holds, by a sparse suffix array.

Sorting every suffix of a large corpus is not needed to find repeats of at least ``length`` bytes.  Each
such string holds an *anchor*: among the places where white space meets a word, the one whose next bytes
have the smallest hash (any place, in strings without such a boundary).  The choice depends on the
string alone, so equal strings have their anchor at the same place.

Suffixes that start at anchors are range-partitioned by their leading bytes, with splitters from a
sample.  Each bucket sorts its suffixes one 8-byte digit at a time and compares neighbours.  Suffixes
that agree in the leading bytes never lie on both sides of a splitter, so no bucket needs another's.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm import blocks
from estatelens.llm.text_arrays import byte_range_hashes, covered, is_space, utf8

#: Leading bytes that suffixes are partitioned and sorted by: two 8-byte digits.
LEAD = 16
#: Documents per block: a byte costs more memory here than where only words are hashed.
BLOCK_ROWS = 512
#: Documents that the splitters are learned from.  Results don't depend on them.
SAMPLE_ROWS = 512
#: Bytes of suffixes that a bucket compares at a time (more only where a single leading string has more).
RUN_BYTES = 1 << 20

REQUEST = "part int, block int, keys array<bigint>"
REPLY = "block int, keys array<bigint>"
SUFFIXES = ("part int, block int, bytes binary, docs array<bigint>, places array<bigint>, befores array<int>, windows array<int>, "
            "known_docs array<bigint>, known_starts array<bigint>, known_ends array<bigint>")
REPEATS = "block int, docs array<bigint>, starts array<bigint>, ends array<bigint>"


def _nearest(places: np.ndarray, ranks: np.ndarray, step: int, reach: int, beats) -> np.ndarray:
    """For each place, the nearest one before (step -1) or after (1) it within reach that beats it, else -1."""
    found, active, distance = np.full(len(places), -1), np.arange(len(places)), 0
    while len(active):
        distance += 1
        other = active + step * distance
        inside = (other >= 0) & (other < len(places))
        active, other = active[inside], other[inside]
        near = np.abs(places[other] - places[active]) <= reach
        active, other = active[near], other[near]
        better = beats(ranks[other], ranks[active])
        found[active[better]] = places[other[better]]
        active = active[~better]
    return found


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All anchors: their places, the hashes of their leading bytes, the first and the last start of the
    strings of the given length that they are the anchor of, and the text that holds them."""
    reach, begins, ends = length - LEAD, offsets[:-1], offsets[1:]
    space = is_space(data)
    edges = np.flatnonzero(space[:-1] & ~space[1:]) if len(data) else np.zeros(0, np.int64)

    def text_of(places):
        return np.searchsorted(ends, places, side="right")

    text = text_of(edges)
    usable = edges + LEAD <= ends[text]
    edges = edges[usable]
    # Where no edge lies within reach, every place may be an anchor.
    long_enough = ends - begins >= length
    stops = np.sort(np.concatenate([edges, begins[long_enough] - 1, ends[long_enough] - LEAD + 1]))
    gaps = np.flatnonzero(np.diff(stops) > reach + 1)
    first, size = stops[gaps] + 1, np.diff(stops)[gaps] - 1
    filled = np.arange(size.sum()) + np.repeat(first - np.append(0, np.cumsum(size))[:-1], size)
    text = text_of(filled)
    filled = filled[(filled >= begins[np.minimum(text, len(begins) - 1)]) & (filled + LEAD <= ends[np.minimum(text, len(ends) - 1)])] if len(filled) else filled

    places = np.concatenate([edges, filled])
    order = np.argsort(places, kind="stable")
    hashes = byte_range_hashes(data, places, places + LEAD)
    ranks = (hashes >> np.uint64(1)) | (np.arange(len(places)) >= len(edges)).astype(np.uint64) << np.uint64(63)
    places, hashes, ranks = places[order], hashes[order], ranks[order]
    text = text_of(places)
    before = _nearest(places, ranks, -1, reach, np.less_equal)
    after = _nearest(places, ranks, 1, reach, np.less)
    low = np.maximum(np.maximum(places - reach, begins[text]), before + 1)
    high = np.minimum(np.minimum(places, ends[text] - length), np.where(after >= 0, after - reach - 1, len(data)))
    own = low <= high
    return places[own], hashes[own], low[own], high[own], text[own]


def _leads(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The leading bytes at the given places as two big-endian digits each."""
    return np.ascontiguousarray(data[places[:, None] + np.arange(LEAD)]).view(">u8").astype(np.uint64)


def _splitters(documents: DataFrame, length: int, n_parts: int) -> np.ndarray:
    sample = documents.where(F.octet_length("text") >= length).orderBy(F.xxhash64("doc_id")).limit(SAMPLE_ROWS).select("text").toArrow()
    data, offsets = utf8(sample.column("text").combine_chunks())
    leads = np.sort(_leads(data, anchors(data, offsets, length)[0]).astype(">u8").view(f"S{LEAD}").ravel())
    return np.unique(leads[np.linspace(0, len(leads) - 1, n_parts + 1).astype(int)[1:-1]]) if len(leads) else leads


def _gathered(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The byte strings at the given places, end to end."""
    sums = np.cumsum(sizes, dtype=np.int64)
    return data[np.arange(sums[-1] if len(sums) else 0) + np.repeat(starts - sums + sizes, sizes)]


def _later_spans(data: np.ndarray, begins: np.ndarray, windows: np.ndarray, docs: np.ndarray, names: np.ndarray, length: int):
    """Spans of the named suffixes' surroundings whose strings a smaller doc_id among them has too: name, start, end."""
    owner = np.repeat(np.arange(len(begins)), windows)
    ahead = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    content = _gathered(data, begins, windows + (length - 1))
    starts = np.arange(len(owner)) + owner * (length - 1)
    _, first, place = blocks.first_per_key(byte_range_hashes(content, starts, starts + length), docs[owner])
    later = docs[owner] > first[place]
    owner, ahead = owner[later], ahead[later]
    new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(ahead, prepend=-1) != 1))
    last = np.append(new, len(owner))[1:] - 1
    return names[owner[new]], ahead[new], ahead[last] + length


def repeated_bytes(documents: DataFrame, length: int = 50) -> DataFrame:
    """Each document without the bytes that lie in a string of the given length which also starts in a
    document with a smaller doc_id.

    documents needs a unique, non-null integer doc_id and a text, taken as UTF-8 (null counts as empty);
    other columns are ignored.  Matches never cross documents and are judged on the input, not on what
    earlier removals leave.  Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept
    (the remaining bytes end to end; a cut may fall within a character).
    """
    texts, n_parts = blocks.dealt_into_blocks(documents, BLOCK_ROWS)
    splitters = _splitters(documents, length, n_parts)

    def block_of(texts: pa.Table):
        column = texts.column("text").combine_chunks()
        column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
        return texts.column("block")[0].as_py(), texts.column("doc_id").to_numpy(), *utf8(column)

    def seeds(texts: pa.Table) -> pa.Table:
        block, _, data, offsets = block_of(texts)
        return blocks.split_by_part(block, np.unique(anchors(data, offsets, length)[1]), n_parts)

    def shared_seeds(requests: pa.Table) -> pa.Table:
        (keys,) = blocks.flat(requests, "keys")
        _, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
        wanted = counts[place] > 1
        return blocks.replies(blocks.blocks_of_keys(requests)[wanted], keys[wanted])

    def suffixes(texts: pa.Table, shared: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return _suffix_rows(0, np.zeros(0, np.uint8), *[np.zeros(0, np.int64)] * 6)
        block, ids, data, offsets = block_of(texts)
        places, hashes, low, high, text = anchors(data, offsets, length)
        (keys,) = blocks.flat(shared, "keys")
        _, place, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        wanted = np.isin(hashes.view(np.int64), keys) | (counts[place] > 1)
        places, low, high, docs, starts = places[wanted], low[wanted], high[wanted], ids[text[wanted]], offsets[text[wanted]]
        # Equal surroundings go out for their first document; in later ones of the block they are known repeats.
        surroundings = byte_range_hashes(data, low, high + length) ^ (places - low).astype(np.uint64)
        _, first, place = blocks.first_per_key(surroundings, docs)
        known = docs > first[place]
        once = np.flatnonzero(~known)
        part = np.searchsorted(splitters, _leads(data, places[once]).astype(">u8").view(f"S{LEAD}").ravel(), side="right") if len(once) else once
        order = np.argsort(part, kind="stable")
        once, part = once[order], part[order]
        return _suffix_rows(block, data, part, docs[once], places[once], low[once], high[once] + length, starts[once], length=length,
                            known=(docs[known], (low - starts)[known], (high - starts)[known] + length))

    def repeats(rows: pa.Table) -> pa.Table:
        docs, places, befores, windows = blocks.flat(rows, "docs", "places", "befores", "windows")
        sizes = windows.astype(np.int64) + (length - 1)
        row_ends = np.cumsum(pc.list_value_length(rows.column("docs")).to_numpy())
        row_bytes = np.diff(np.append(0, np.cumsum(sizes))[np.append(0, row_ends)])
        data = np.frombuffer(b"".join(pa.decompress(content, int(size), codec="zstd", asbytes=True) if size else b""
                                      for content, size in zip(rows.column("bytes").to_pylist(), row_bytes)), np.uint8)
        begins = np.cumsum(sizes) - sizes
        # Sort by the leading bytes, digit by digit, and keep suffixes that a neighbour agrees with.
        digits = _leads(data, begins + befores) if len(docs) else np.zeros((0, 2), np.uint64)
        order = np.lexsort((digits[:, 1], digits[:, 0]))
        same = (digits[order][1:] == digits[order][:-1]).all(axis=1)
        paired = np.append(same, False)[: len(docs)]
        paired[1:] |= same
        heads = np.append(True, ~same)[: len(docs)][paired]
        chosen = order[paired]
        # Equal strings have equal leading bytes, so runs of whole groups are compared on their own.
        run = (np.cumsum(sizes[chosen]) // RUN_BYTES)[heads]
        edges = np.append(np.flatnonzero(heads)[np.diff(run, prepend=-1) != 0], len(chosen))
        spans = [_later_spans(data, begins[some], windows[some], docs[some], some, length)
                 for some in (chosen[a:b] for a, b in zip(edges, edges[1:]))]
        owner, opens, closes = (np.concatenate([np.zeros(0, np.int64), *part]) for part in (zip(*spans) if spans else ((), (), ())))
        entry_blocks = np.repeat(rows.column("block").to_numpy(), pc.list_value_length(rows.column("docs")).to_numpy())
        known = blocks.flat(rows, "known_docs", "known_starts", "known_ends")
        known_blocks = np.repeat(rows.column("block").to_numpy(), pc.list_value_length(rows.column("known_docs")).to_numpy())
        columns = [np.concatenate(pair) for pair in zip(
            (entry_blocks[owner], docs[owner], places[owner] + opens, places[owner] + closes), (known_blocks, *known))]
        order = np.argsort(columns[0], kind="stable")
        block, doc, start, end = (column[order] for column in columns)
        edges = np.append(np.flatnonzero(np.diff(block, prepend=-1)), len(block))
        return pa.table({"block": pa.array(block[edges[:-1]].astype(np.int32)), "docs": blocks.lists(doc, edges), "starts": blocks.lists(start, edges), "ends": blocks.lists(end, edges)})

    def without_repeats(texts: pa.Table, found: pa.Table) -> pa.Table:
        if not texts.num_rows:
            ids, data, offsets = np.zeros(0, np.int64), np.zeros(0, np.uint8), np.zeros(1, np.int64)
        else:
            _, ids, data, offsets = block_of(texts)
        docs, starts, ends = blocks.flat(found, "docs", "starts", "ends")
        order = np.argsort(ids)
        origin = offsets[order[np.searchsorted(ids[order], docs)]] if len(docs) else docs
        removed = covered(len(data), origin + starts, origin + ends)
        sums = np.append(0, np.cumsum(removed))
        opens = removed & np.append(True, ~removed[:-1])[: len(removed)]
        inner = offsets[:-1][offsets[:-1] < offsets[1:]]
        opens[inner] = removed[inner]
        kept = offsets - sums[offsets]
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_bytes": pa.array(np.diff(offsets)), "n_removed": pa.array(np.diff(sums[offsets])),
                         "n_spans": pa.array(np.diff(np.append(0, np.cumsum(opens))[offsets])),
                         "kept": pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(kept), pa.py_buffer(data[~removed])]).cast(pa.binary())})

    by_block = texts.groupBy("block")
    shared = by_block.applyInArrow(seeds, REQUEST).groupBy("part").applyInArrow(shared_seeds, REPLY)
    buckets = by_block.cogroup(shared.groupBy("block")).applyInArrow(suffixes, SUFFIXES)
    found = buckets.groupBy("part").applyInArrow(repeats, REPEATS)
    return by_block.cogroup(found.groupBy("block")).applyInArrow(without_repeats, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def _suffix_rows(block: int, data: np.ndarray, part, docs, places, low, end, starts, length: int = 0, known=None) -> pa.Table:
    """One row per part with its suffixes, in ascending order of part; known repeats go along in the first row."""
    heads = np.flatnonzero(np.diff(part, prepend=-1))
    if known is not None and len(known[0]) and not len(heads):
        heads, part = np.zeros(1, np.int64), np.array([block])
    edges = np.append(heads, len(docs))
    sizes = end - low
    known = known if known is not None else (np.zeros(0, np.int64),) * 3
    first = np.minimum(np.arange(len(edges)), 1) * len(known[0])
    return pa.table({
        "part": pa.array(part[heads].astype(np.int32)), "block": pa.array(np.full(len(heads), block, np.int32)),
        "bytes": pa.array([pa.compress(_gathered(data, low[a:b], sizes[a:b]).tobytes(), codec="zstd", asbytes=True) for a, b in zip(edges, edges[1:])], pa.binary()),
        "docs": blocks.lists(docs, edges), "places": blocks.lists(low - starts, edges), "befores": blocks.lists((places - low).astype(np.int32), edges),
        "windows": blocks.lists((sizes - length + 1).astype(np.int32), edges),
        "known_docs": blocks.lists(known[0], first), "known_starts": blocks.lists(known[1], first), "known_ends": blocks.lists(known[2], first)})


def repeated_byte_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from every document as repeats of 50 bytes or more, and a digest of what is kept."""
    result = repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"), length=50)
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
