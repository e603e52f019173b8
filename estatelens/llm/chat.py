"""Conversations as training texts of bounded length, and the way back.

A turn reads ``<|turn|>role\\ntext<|end|>\\n``.  Strings that could pass for control marks, of this or of
other common templates, get a backslash after their first character, which the way back removes.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.text_arrays import pieces
from estatelens.llm.tokens import encoder

_MARK = r"(?=\||/?s>|</?SYS>>|/?INST\])"
_PLAIN, _ESCAPED = re.compile(r"([<\[])(\\*)" + _MARK), re.compile(r"([<\[])\\(\\*)" + _MARK)
_TURN = re.compile(r"<\|turn\|>([^\n]*)\n(.*?)<\|end\|>\n", re.DOTALL)

WINDOWS = ("conv_id bigint, window bigint, text string, new_from bigint, loss array<struct<start: bigint, end: bigint>>, n_tokens bigint")
DIGESTS = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")


def escaped(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2", text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _role_mark(role: str) -> str:
    return escaped(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role(mark: str) -> str:
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescaped(mark))


def _turn(role: str, text: str) -> tuple[bool, str, str]:
    """Whether a turn is one to learn from, what stands before its text, and its escaped text."""
    return role == "assistant", f"<|turn|>{_role_mark(role)}\n", escaped(text)


class _Conversation:
    """Cuts the turns of one conversation into windows as they come; only the current window is held.

    total is the running sum of turn tokens.  A span of turns costs the difference of two such sums.
    """

    def __init__(self, conv_id: int, longest: int, history: int):
        self.conv_id, self.longest, self.history = conv_id, longest, history
        self.system, self.system_tokens = None, 0
        self.turns: deque = deque()  # (total before the turn, turn) of the repeated and the new turns
        self.repeated, self.total, self.window, self.room_for_system = 0, 0, 0, True

    def add(self, role: str, turn: tuple[bool, str, str], tokens: int) -> Iterator[tuple]:
        if self.total == 0 and role == "system" and 2 * tokens <= self.longest:
            self.system, self.system_tokens = turn, tokens
        if len(self.turns) > self.repeated and self.total - self.turns[0][0] + tokens + self.kept_system() > self.longest:
            yield self.finished()
            self.room_for_system = tokens + self.system_tokens <= self.longest
            room = max(0, min(self.history, self.longest - tokens - self.system_tokens))
            while self.turns and self.total - self.turns[0][0] > room:
                self.turns.popleft()
            self.repeated = len(self.turns)
        self.turns.append((self.total, turn))
        self.total += tokens

    def kept_system(self) -> int:
        """Tokens of the system turn where it stands before turns that don't include it."""
        return self.system_tokens if self.system and self.room_for_system and self.turns[0][0] > 0 else 0

    def finished(self) -> tuple:
        parts, loss, length, new_from = [], [], 0, 0
        turns, repeated = [turn for _, turn in self.turns], self.repeated
        if self.kept_system():
            turns, repeated = [self.system, *turns], repeated + 1
        for i, (learned, head, body) in enumerate(turns):
            new_from = length if i == repeated else new_from
            if learned and i >= repeated and body:
                loss.append({"start": length + len(head), "end": length + len(head) + len(body)})
            parts += head, body, "<|end|>\n"
            length += len(head) + len(body) + len("<|end|>\n")
        self.window += 1
        return self.conv_id, self.window - 1, "".join(parts), new_from, loss, self.total - self.turns[0][0] + self.kept_system()


def _batches(rows: Iterator[tuple], schema: str, text_at: int | None = None) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of a few thousand rows or a few million characters."""
    names = [field.split(" ")[0] for field in re.split(r", (?=\w+ \w)", re.sub(r"<.*?>>", "", schema))]
    kinds = {"string": pa.string(), "array": pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), "bigint": pa.int64()}
    types = [kinds[field.split(" ")[1]] for field in re.split(r", (?=\w+ \w)", re.sub(r"<.*?>>", "", schema))]
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*held), types)], names)

    for row in rows:
        held.append(row)
        size += len(row[text_at]) if text_at is not None else 0
        if len(held) >= 4096 or size > 1 << 22:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def formatted_conversations(turns: DataFrame, tokenizer_path: str, longest: int = 2048, history: int = 512) -> DataFrame:
    """Format all conversations as windows of whole turns, of at most longest tokens each.

    turns needs an integer conv_id that is not null, turn, role and text; other columns are ignored.
    Null roles and texts count as empty.  Turns go by turn, null turns last, equal ones by role and text;
    repeated rows are turns of their own.  Returns one row per window:

    * conv_id, window (from 0), text, n_tokens;
    * new_from: the code point where turns that no earlier window has begin.  Before it stand the system
      turn, if the conversation opens with one, and the last turns before it, up to history tokens;
    * loss: the code points to learn from, the texts of new assistant turns.  Repeated turns are masked.

    Tokens are those of the finished text, marks and roles included.  A turn longer than a window stays
    whole in a window of its own.  A system turn is not repeated if it takes over half a window, or does not
    fit beside a long turn.  Turns stream through sorted, so a task holds one window at a time.
    """
    columns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = columns.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")

    def windows(batches):
        encode, current = encoder(tokenizer_path).encode, None
        for batch in pieces(batches):
            roles = batch.column("role").to_pylist()
            turns = [_turn(role, text) for role, text in zip(roles, batch.column("text").to_pylist())]
            _, offsets = encode(pa.array([f"{head}{body}<|end|>\n" for _, head, body in turns], pa.string()))
            for conv_id, role, turn, tokens in zip(batch.column("conv_id").to_pylist(), roles, turns, (offsets[1:] - offsets[:-1]).tolist()):
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        yield current.finished()
                    current = _Conversation(conv_id, longest, history)
                yield from current.add(role, turn, tokens)
        if current is not None:
            yield current.finished()

    return ordered.mapInArrow(lambda batches: _batches(windows(batches), WINDOWS, text_at=2), WINDOWS)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read formatted conversations back: one row per conversation with digests of what the windows say.

    * n_turns, and turns_sha256 over role, newline, text, newline of every turn, repeats left out;
    * loss_chars and loss_sha256 of all text under the loss mask, unescaped, end to end;
    * formatted_chars: the code points of all windows.
    """
    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")

    def digests(batches):
        current = None
        for batch in batches:
            for row in batch.to_pylist():
                if current is None or current[0] != row["conv_id"]:
                    if current is not None:
                        yield current[0], current[1], current[2].hexdigest(), current[3], current[4].hexdigest(), current[5]
                    current = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                text = row["text"]
                for mark, body in _TURN.findall(text, row["new_from"]):
                    current[1] += 1
                    current[2].update(f"{_role(mark)}\n{unescaped(body)}\n".encode())
                for span in row["loss"]:
                    learned = unescaped(text[span["start"]: span["end"]])
                    current[3] += len(learned)
                    current[4].update(learned.encode())
                current[5] += len(text)
        if current is not None:
            yield current[0], current[1], current[2].hexdigest(), current[3], current[4].hexdigest(), current[5]

    return ordered.mapInArrow(lambda batches: _batches(digests(batches), DIGESTS), DIGESTS)
