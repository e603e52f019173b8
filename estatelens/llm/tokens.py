"""Token ids of many texts at once, as the ``tokenizers`` library gives them.

A byte-level BPE tokenizer first cuts a text into short pieces (a word with the space before it, a run
of digits, of symbols or of white space) and then encodes each piece on its own.  Pieces recur, so
they are cut here in numpy for a whole column of texts and each distinct piece is given to the library
once.  Texts that contain a special token's string, and tokenizers of any other kind, go to the
library whole.
"""

from __future__ import annotations

import functools
import itertools
import json
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from estatelens.llm.text_arrays import code_points, code_range_hashes, pieces

#: Distinct pieces whose ids a process remembers; beyond this it starts afresh.
REMEMBERED_PIECES = 500_000
SLOTS = 1 << 20
#: Text is encoded this many bytes at a time, as that takes about 50 times their memory.
ENCODED_BYTES = 1 << 17

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
#: What the byte-level splitting pattern takes for white space.
_WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Endings that stay with the apostrophe before them.
_ENDINGS = ["s", "t", "re", "ve", "m", "ll", "d"]


@functools.cache
def _kinds() -> np.ndarray:
    kinds = np.array([{"L": _LETTER, "N": _NUMBER}.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)], np.uint8)
    kinds[_WHITE_SPACE] = _SPACE
    return kinds


def piece_starts(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the byte-level pieces of texts begin, given their code points end to end."""
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    text_start = np.zeros(n + 1, bool)
    text_start[offsets] = True
    kind = _kinds()[codes]
    start = text_start[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]

    # The last of several white-space characters before a word leaves the others, and a plain space joins the word.
    space = kind == _SPACE
    before_word = np.flatnonzero(space[:-1] & ~space[1:] & ~text_start[1:n])
    start[before_word] = True
    start[before_word[codes[before_word] == 32] + 1] = False

    # An apostrophe on its own takes a short ending along.
    lone = np.flatnonzero((codes[:-1] == 39) & start[:-1] & (kind[1:] == _LETTER) & ~text_start[1:n])
    padded = np.append(codes, [0, 0])
    open_text = ~text_start[np.minimum(lone + 2, n)]
    length = np.zeros(len(lone), np.int64)
    for ending in _ENDINGS:
        same = padded[lone + 1] == ord(ending[0])
        if len(ending) == 2:
            same &= open_text & (padded[lone + 2] == ord(ending[1]))
        length[same & (length == 0)] = len(ending)
    lone, length = lone[length > 0], length[length > 0]
    start[lone + 1] = False
    start = np.append(start, False)
    start[lone + 1 + length] = True
    return np.flatnonzero(start[:n])


def _merge_core(settings: dict) -> tiktoken.Encoding | None:
    """The same merges as a tiktoken encoding, which is several times faster on single pieces.

    Only for vocabularies whose ids number the bytes first and then the merges in order: then the merge
    order is the id order, and both libraries give the same ids.
    """
    model, cutter = settings["model"], settings.get("pre_tokenizer") or {}
    merges = ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in model.get("merges", [])]
    if (settings.get("normalizer") is not None or cutter.get("type") != "ByteLevel" or cutter.get("add_prefix_space")
            or not cutter.get("use_regex", True) or model.get("type") != "BPE" or model.get("dropout") or model.get("ignore_merges")
            or any(model["vocab"].get(merged) != 256 + i for i, merged in enumerate(merges))):
        return None
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    special = {token["content"] for token in settings.get("added_tokens", [])}
    ranks = {bytes(map(byte_of.__getitem__, piece)): i for piece, i in model["vocab"].items() if piece not in special}
    return tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})


class _Memory:
    """Token ids of pieces by hash: a table in which a new piece may take another's slot."""

    def __init__(self):
        self.keys, self.entry = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int32)
        self.starts, self.ids, self.entries, self.used = np.zeros(1 << 16, np.int64), np.zeros(1 << 18, np.int32), 1, 0

    def add(self, keys: np.ndarray, found: list[list[int]]) -> np.ndarray:
        """Store the ids of new pieces; returns their entries."""
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(itertools.chain.from_iterable(found), np.int32, sizes.sum())
        entries = np.arange(self.entries, self.entries + len(found), dtype=np.int32)
        while len(self.starts) < self.entries + len(found) + 1:
            self.starts = np.append(self.starts, np.zeros_like(self.starts))
        while len(self.ids) < self.used + len(ids):
            self.ids = np.append(self.ids, np.zeros_like(self.ids))
        self.starts[self.entries] = self.used
        self.starts[entries + 1] = self.used + np.cumsum(sizes)
        self.ids[self.used: self.used + len(ids)] = ids
        self.entries, self.used = self.entries + len(found), self.used + len(ids)
        slots = keys & np.uint64(SLOTS - 1)
        self.keys[slots], self.entry[slots] = keys, entries
        # Of several new pieces with one slot, the last one written to either array keeps it.
        self.keys[slots] = keys[self.entry[slots] - entries[0]] if len(keys) else keys
        return entries


class Encoder:
    """Encodes columns of texts with one tokenizer file."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.core = _merge_core(settings)
        self.special = [token["content"] for token in settings.get("added_tokens", [])]
        self.memory = _Memory()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and each text's offset among them (a null text has none)."""
        texts = pc.fill_null(texts, "")
        whole = np.full(len(texts), self.core is None)
        for token in self.special:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        if not whole.any():
            return self._encode_runs(texts)
        ids, offsets = self._encode_runs(pc.if_else(pa.array(whole), "", texts))
        parts = np.split(ids, offsets[1:-1])
        for row in np.flatnonzero(whole):
            parts[row] = np.array(self.tokenizer.encode(texts[row].as_py(), add_special_tokens=False).ids, np.int32)
        return np.concatenate(parts), np.append(0, np.cumsum([len(part) for part in parts]))

    def _encode_runs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        runs = pieces(iter([pa.record_batch([texts], ["text"])]), size=ENCODED_BYTES)
        ids, offsets = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for own, ends in (self._encode_pieces(run.column("text")) for run in runs):
            ids.append(own)
            offsets.append(offsets[-1][-1] + ends[1:])
        return np.concatenate(ids), np.concatenate(offsets)

    def _encode_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        joined, codes, offsets = code_points(texts)
        starts = piece_starts(codes, offsets)
        ends = np.append(starts[1:], len(codes)) if len(starts) else starts
        keys = code_range_hashes(codes, starts, ends)
        if self.memory.entries > REMEMBERED_PIECES:
            self.memory = _Memory()
        memory, slots = self.memory, keys & np.uint64(SLOTS - 1)
        entries = memory.entry[slots]
        new = np.flatnonzero((memory.keys[slots] != keys) | (entries == 0))
        if len(new):
            distinct, first, place = np.unique(keys[new], return_index=True, return_inverse=True)
            first = new[first]
            encode = self.core.encode_ordinary
            found = [encode(joined[start:end]) for start, end in zip(starts[first].tolist(), ends[first].tolist())]
            entries[new] = memory.add(distinct, found)[place]
        begins = memory.starts[entries]
        sizes = memory.starts[entries + 1] - begins
        sums = np.append(0, np.cumsum(sizes))
        places = np.arange(sums[-1]) + np.repeat(begins - sums[:-1], sizes)
        return memory.ids[places], sums[np.searchsorted(starts, offsets)]


@functools.cache
def encoder(path: str) -> Encoder:
    """The encoder of this process for a tokenizer file."""
    return Encoder(path)
