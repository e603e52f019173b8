"""Words and rolling hashes of many texts at once, as numpy arrays over Arrow string columns.

A *word* is a maximal run of bytes other than space and the control characters 9 to 13.  Those
separators are single bytes in UTF-8, so words are found and hashed without decoding any text.
Hashes are 64 bits wide and depend on content alone, so they agree between tasks and reruns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text is worked on in pieces of about this many bytes; a longer single text is one piece.
PIECE_BYTES = 1 << 20
#: Bytes are hashed this many at a time, as that takes about 40 times their memory.
HASH_BYTES = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
#: Every byte with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes separate words."""
    return _SPACE[data]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection on unsigned 64-bit integers)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse, self.up, self.down = base, pow(base, -1, 1 << 64), np.ones(1, np.uint64), np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            steps = np.full(size, self.base, np.uint64), np.full(size, self.inverse, np.uint64)
            for step in steps:
                step[0] = 1
            self.up, self.down = (np.multiply.accumulate(step) for step in steps)
        return self.up[:n], self.down[:n]


_BYTE_POWERS, _WORD_POWERS = _Powers(_BASE), _Powers(0xD1342543DE82EF95)


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    up, down = powers.get(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, up[: len(values)], out=sums[1:])
    np.cumsum(sums, out=sums)
    return mix((sums[ends] - sums[starts]) * down[starts])


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows holding about size bytes of text each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // size
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offset of each text in them (nulls are empty)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if offsets else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


class Words:
    """The words of a run of texts: where each starts and ends, and which text holds it.

    between tells for each byte value whether it separates words.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE):
        self.data, self.offsets = data, offsets
        inside = np.zeros(len(data) + 1, bool)
        np.logical_not(between[data], out=inside[:-1])
        edge = np.empty(len(data) + 1, bool)
        edge[0] = True
        np.not_equal(inside[1:], inside[:-1], out=edge[1:])
        edge[offsets] = True
        marks = np.flatnonzero(edge)
        word = inside[marks]
        self.starts = marks[word]
        self.ends = marks[1:][word[:-1]]
        #: First word of each text, and one past the last word of the last.
        self.first = np.searchsorted(self.starts, offsets)
        self.row = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return byte_range_hashes(self.data, self.starts, self.ends)

    def windows(self, n: int) -> np.ndarray:
        """First words of all runs of n consecutive words of one text."""
        if len(self) < n:
            return np.zeros(0, np.int64)
        return np.flatnonzero(self.row[n - 1:] == self.row[: len(self) - n + 1])


def window_hashes(hashes: np.ndarray, starts: np.ndarray, n: int | np.ndarray) -> np.ndarray:
    """Hashes of the runs of n items that begin at the given places."""
    return _range_hashes(hashes, starts, starts + n, _WORD_POWERS)


def byte_range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings between the given places."""
    if len(data) <= HASH_BYTES:
        return _range_hashes(_BYTE_VALUES[data], starts, ends, _BYTE_POWERS)
    hashes = np.empty(len(starts), np.uint64)
    order = np.argsort(starts, kind="stable")
    edges = np.searchsorted(starts[order], np.arange(0, len(data) + HASH_BYTES, HASH_BYTES))
    for some in (order[a:b] for a, b in zip(edges, edges[1:]) if a < b):
        first = starts[some[0]]
        hashes[some] = _range_hashes(_BYTE_VALUES[data[first: ends[some].max()]], starts[some] - first, ends[some] - first, _BYTE_POWERS)
    return hashes


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of length places lie in at least one of the intervals [start, end)."""
    change = np.bincount(starts, minlength=length + 1) - np.bincount(ends, minlength=length + 1)
    return np.cumsum(change[:length]) > 0


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """For each full window of the given width, the place of its smallest value (the first of equals).

    Windows are halved repeatedly, so the cost grows with the logarithm of the width.
    """
    if len(values) < width:
        return np.zeros(0, np.int64)
    best, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        span += step
    return best


def code_points(column: pa.Array) -> tuple[str, np.ndarray, np.ndarray]:
    """All texts joined, their code points, and the offset of each text among these."""
    data, offsets = utf8(column)
    joined = data.tobytes().decode("utf-8")
    leading = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    return joined, np.frombuffer(joined.encode("utf-32-le"), np.uint32), leading[offsets]


def code_range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs of code points between the given places."""
    return _range_hashes(mix(codes + np.uint64(1)), starts, ends, _BYTE_POWERS)
