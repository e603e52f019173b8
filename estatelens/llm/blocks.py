"""Finding keys that several blocks of documents hold, without a row for every key.

Documents are dealt by their id into blocks of about BLOCK_ROWS, or fewer if their texts are long.  A
block sends its distinct 64-bit keys as sorted arrays, one for each *part* of the key range, and hears
back which of them matter elsewhere.  A key that a third of all documents hold thus costs one entry per
block, and no task sees more than one part's keys or one block's texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 512
#: Text in a block; a task takes about 50 times as much memory while it works on one.
BLOCK_BYTES = 1 << 21


def dealt_into_blocks(documents: DataFrame, rows: int | None = None) -> tuple[DataFrame, int]:
    """doc_id and text with their block number, kept together by block; and the number of blocks."""
    size = documents.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    n_blocks = max(1, -(-size["rows"] // (rows or BLOCK_ROWS)), -(-size["bytes"] // BLOCK_BYTES))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int")
    return documents.select("doc_id", "text", block.alias("block")).repartition("block"), n_blocks


def lists(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """One list for each pair of neighbouring edges."""
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values))


def split_by_part(block: int, keys: np.ndarray, n_parts: int, **columns: np.ndarray) -> pa.Table:
    """Rows (part, block, keys, ...) for ascending unsigned keys; further columns go along with the keys."""
    part = ((keys >> np.uint64(32)) * np.uint64(n_parts)) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(part, prepend=np.uint64(n_parts)))
    edges = np.append(starts, len(keys))
    return pa.table({"part": pa.array(part[starts].astype(np.int32)), "block": pa.array(np.full(len(starts), block, np.int32)),
                     "keys": lists(keys.view(np.int64), edges)} | {name: lists(values, edges) for name, values in columns.items()})


def flat(table: pa.Table, *names: str) -> list[np.ndarray]:
    """The given list columns of a table, each end to end."""
    return [table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False) if table.num_rows else np.zeros(0, np.int64)
            for name in names]


def blocks_of_keys(table: pa.Table) -> np.ndarray:
    """The block of every key that flat() returns."""
    sizes = pc.list_value_length(table.column("keys")).to_numpy()
    return np.repeat(table.column("block").to_numpy(), sizes)


def replies(blocks: np.ndarray, keys: np.ndarray) -> pa.Table:
    """Rows (block, keys) that tell each block its keys among those given."""
    order = np.argsort(blocks, kind="stable")
    blocks, keys = blocks[order], keys[order]
    starts = np.flatnonzero(np.diff(blocks, prepend=-1))
    return pa.table({"block": pa.array(blocks[starts].astype(np.int32)), "keys": lists(keys, np.append(starts, len(keys)))})


def first_per_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, the smallest value of each, and the place of each input key among them."""
    distinct, place = np.unique(keys, return_inverse=True)
    smallest = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(smallest, place, values)
    return distinct, smallest, place
