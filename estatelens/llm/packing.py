"""Packing of documents into training sequences of bounded length, in their given order.

Where one sequence ends and the next begins is chosen by dynamic programming over the ends of
documents and sentences: the cost is the padding plus a penalty for cutting inside a document.  With
b the number of tokens before a cut and W the longest sequence,

    cost(j) = penalty(j) + min over cuts i with b(j) - b(i) <= W of (cost(i) + W - (b(j) - b(i)))

so the best i minimises cost(i) + b(i) over a sliding range, which a monotone queue yields in constant
time per cut.
"""

from __future__ import annotations

import functools
import os
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.text_arrays import pieces
from estatelens.llm.tokens import encoder

#: Padding tokens that a cut is worth avoiding: after a sentence within a document, and within a sentence.
SENTENCE_PENALTY, WORD_PENALTY = 8, 64
#: A sentence may be cut at this many places per longest sequence.
PLACES = 32

PIECES = "doc_id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


@functools.cache
def _sentence_ends(tokenizer_path: str) -> np.ndarray:
    """For each token id, whether a sentence or line ends with it."""
    tokenizer = encoder(tokenizer_path).tokenizer
    texts = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    return np.array(["\n" in text or text.rstrip(" \"')]»”").endswith((".", "!", "?", "…", "。")) for text in texts])


def best_cuts(places: np.ndarray, penalties: np.ndarray, longest: int) -> list[int]:
    """The cheapest choice of cuts, as indexes into places, from its first to its last entry.

    places ascends, with steps of at most longest.
    """
    where, penalty = places.tolist(), penalties.tolist()
    came_from = [0] * len(where)
    queue = deque([(where[0], where[0], 0)])  # (cost + place, place, index), ascending in the first
    for j in range(1, len(where)):
        place = where[j]
        while queue[0][1] < place - longest:
            queue.popleft()
        value, _, came_from[j] = queue[0]
        value += longest + penalty[j]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, place, j))
    cuts = [len(where) - 1]
    while cuts[-1]:
        cuts.append(came_from[cuts[-1]])
    return cuts[::-1]


class _Stream:
    """Documents of one task that are not yet packed, end to end."""

    def __init__(self, longest: int, sentence_end: np.ndarray, first_sequence: int):
        self.longest, self.sentence_end, self.sequence = longest, sentence_end, first_sequence
        self.ids = np.zeros(0, np.uint32)
        self.docs = self.starts = self.sizes = np.zeros(0, np.int64)  # starts: may lie before the stream, where a document began

    def add(self, docs: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        self.docs, self.starts, self.sizes = (np.concatenate(pair) for pair in ((self.docs, docs), (self.starts, starts), (self.sizes, sizes)))

    def packed(self, last: bool) -> pa.RecordBatch | None:
        """The pieces of all finished sequences; the tail waits for what follows, unless this is the last call."""
        n, doc_ends = len(self.ids), self.starts + self.sizes
        penalties = np.full(n + 1, -1)
        penalties[:: max(1, self.longest // PLACES)] = WORD_PENALTY
        penalties[1:][self.sentence_end[self.ids]] = SENTENCE_PENALTY
        penalties[doc_ends] = 0
        penalties[0] = penalties[n] = 0
        places = np.flatnonzero(penalties >= 0)
        cuts = places[best_cuts(places, penalties[places], self.longest)]
        cuts = cuts if last else cuts[:-1]
        done = cuts[-1]
        if len(cuts) < 2:
            return None
        begins = np.unique(np.concatenate([cuts[:-1], self.starts[(self.starts > 0) & (self.starts < done)]]))
        ends = np.append(begins[1:], done)
        doc, sequence = np.searchsorted(doc_ends, begins, side="right"), np.searchsorted(cuts, begins, side="right") - 1
        data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begins), [
            None, pa.py_buffer(4 * np.append(begins, done)), pa.py_buffer(self.ids.astype("<u4"))]).cast(pa.binary())
        out = pa.RecordBatch.from_arrays([
            pa.array(self.docs[doc]), pa.array(begins - self.starts[doc]), pa.array(ends - begins), data, pa.array(self.sizes[doc]),
            pa.array(self.sequence + sequence), pa.array(begins - cuts[sequence])],
            ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"])
        self.sequence += len(cuts) - 1
        left = doc_ends > done
        self.ids, self.docs, self.starts, self.sizes = self.ids[done:], self.docs[left], self.starts[left] - done, self.sizes[left]
        return out


def packed_documents(documents: DataFrame, tokenizer_path: str, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack all documents into sequences of at most longest tokens, with little padding.

    documents needs a non-null integer doc_id and a text (null counts as empty); other columns are
    ignored, and repeated rows are packed as often as they come.  A document is the ids of its text,
    without added special tokens, then end_id.  Returns one row per piece of a document:

    * doc_id, start (its document's ids before the piece), length, doc_tokens (ids of the document);
    * token_ids: the piece as little-endian unsigned 32-bit integers;
    * sequence_id, and offset of the piece in that sequence; the pieces of a sequence leave no gap.

    Each partition is packed on its own, in its row order, so only its last sequence may end early.
    """

    def packed(batches):
        own = encoder(tokenizer_path)
        stream = _Stream(longest, np.append(_sentence_ends(tokenizer_path), np.zeros(end_id + 1, bool)), TaskContext.get().partitionId() << 40)
        for batch in pieces(batches):
            ids, offsets = own.encode(batch.column("text"))
            stream.add(batch.column("doc_id").to_numpy(), np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1)
            if (out := stream.packed(last=False)) is not None:
                yield out
        if len(stream.ids) and (out := stream.packed(last=True)) is not None:
            yield out

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(packed, PIECES)


def packing_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies among sequences of 2048 tokens, with a checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = packed_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
