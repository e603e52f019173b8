"""Quality rules on how much of a text repeats itself.

Rolling hashes of several n-gram lengths find the word runs that a text has used before; the share of
its characters inside them, and inside repeated lines, decides with a few base rules whether it is kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from estatelens.llm.text_arrays import Words, byte_range_hashes, covered, mix, pieces, utf8, window_hashes

#: Largest share of a text's word characters inside word runs, or lines, that occurred earlier in it.
COVERAGE_LIMITS = {5: 0.30, 7: 0.26, 10: 0.22}
LINE_LIMIT = 0.30
MIN_WORDS, REPEAT_WINDOW, REPEAT_PERCENT = 20, 8, 30

MEASURES = ("doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
            "dup_line_chars bigint, " + "".join(f"dup_{n}gram_chars bigint, " for n in COVERAGE_LIMITS) + "base_failed boolean, kept boolean")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _seen(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occurred earlier in the array, and which occur more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    earlier, repeated = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:][same]] = True
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    return earlier, repeated


def _measures(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = utf8(batch.column("text"))
    words = Words(data, offsets)
    salt = mix(np.arange(1, len(offsets) + 1, dtype=np.uint64))
    leading = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    chars = leading[words.ends] - leading[words.starts]

    def per_text(amounts: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(amounts))[words.first])

    hashes, in_runs = words.hashes(), {}
    for n in {*COVERAGE_LIMITS, REPEAT_WINDOW}:
        starts = words.windows(n)
        earlier, repeated = _seen(window_hashes(hashes, starts, n) ^ salt[words.row[starts]])
        found = starts[repeated if n == REPEAT_WINDOW else earlier]
        in_runs[n] = covered(len(words), found, found + n)

    breaks = np.flatnonzero(data == 10)
    begins = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, offsets[1:]]))
    text = np.searchsorted(breaks, offsets) + np.arange(len(offsets))  # first line of each text
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(text))
    first_word, last_word = np.searchsorted(words.starts, begins), np.searchsorted(words.starts, ends)
    lines = np.flatnonzero(last_word > first_word)
    earlier, _ = _seen(byte_range_hashes(data, begins[lines], ends[lines]) ^ salt[row[lines]])
    repeated = lines[earlier]
    char_sums = np.append(0, np.cumsum(chars))
    line_chars = np.bincount(row[repeated], char_sums[last_word[repeated]] - char_sums[first_word[repeated]], len(offsets) - 1)

    repeat_words, total = per_text(in_runs[REPEAT_WINDOW]), per_text(chars)
    run_chars = [per_text(chars * in_runs[n]) for n in COVERAGE_LIMITS]
    failed = (words.counts < MIN_WORDS) | (100 * repeat_words > REPEAT_PERCENT * words.counts)
    kept = ~failed & (line_chars <= LINE_LIMIT * total)
    for found, limit in zip(run_chars, COVERAGE_LIMITS.values()):
        kept &= found <= limit * total
    numbers = [words.counts, total, np.diff(np.append(0, np.cumsum(_SYMBOL[data]))[offsets]),
               np.bincount(row[repeated], minlength=len(offsets) - 1), repeat_words, line_chars, *run_chars]
    names = [field.split(" ")[0] for field in MEASURES.split(", ")]
    return pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *(pa.array(n.astype(np.int64)) for n in numbers), pa.array(failed), pa.array(kept)], names)


def repetition_measures(documents: DataFrame) -> DataFrame:
    """How much of every text repeats itself, and whether the text is kept.

    documents needs an integer doc_id and a text (null counts as empty); other columns are ignored and
    repeated rows are judged one by one.  Returns per row:

    * n_words; word_chars, the code points in words; n_symbols, characters among ``#*$%&|<>``;
    * n_dup_lines, lines with a word that equal an earlier line; dup_line_chars, the word characters in them;
    * n_repeat_words, words in 8-word windows that the text holds twice or more, the first included;
    * dup_5gram_chars and so on: word characters in runs of so many words that occurred earlier in the text;
    * base_failed: under 20 words, or over 30% of the words in repeated windows;
    * kept: not base_failed, and every share of characters within COVERAGE_LIMITS and LINE_LIMIT.
    """
    return documents.select("doc_id", "text").mapInArrow(lambda batches: map(_measures, pieces(batches)), MEASURES)


def without_repetitive(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, whose texts repetition_measures() keeps."""

    def kept(batches):
        for batch in pieces(batches):
            yield batch.filter(_measures(batch).column("kept"))

    return documents.mapInArrow(kept, documents.schema)


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repetition measures of every document and the verdict on it."""
    measures = repetition_measures(spark.read.parquet(f"{data_dir}/documents.parquet"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return measures.select(*first, *(name for name in measures.columns if name not in first))
