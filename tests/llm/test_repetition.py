"""Repetition measures against a plain count."""

import re
from collections import Counter

from estatelens.llm.repetition import COVERAGE_LIMITS, LINE_LIMIT, repetition_measures

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words = WORD.findall(text or "")
    total = sum(map(len, words))

    def within(n, first_too):
        runs = [tuple(words[p:p + n]) for p in range(len(words) - n + 1)]
        counts, seen, places = Counter(runs), set(), set()
        for p, run in enumerate(runs):
            if counts[run] > 1 if first_too else run in seen:
                places |= set(range(p, p + n))
            seen.add(run)
        return places

    lines, seen, dup_lines = [line for line in (text or "").split("\n") if WORD.search(line)], set(), []
    for line in lines:
        dup_lines += [line] if line in seen else []
        seen.add(line)
    repeat = len(within(8, True))
    line_chars = sum(len(w) for line in dup_lines for w in WORD.findall(line))
    runs = [sum(len(words[p]) for p in within(n, False)) for n in COVERAGE_LIMITS]
    failed = len(words) < 20 or 100 * repeat > 30 * len(words)
    kept = not failed and line_chars <= LINE_LIMIT * total and all(c <= limit * total for c, limit in zip(runs, COVERAGE_LIMITS.values()))
    return (len(words), total, len(re.findall(r"[#*$%&|<>]", text or "")), len(dup_lines), repeat, line_chars, *runs, failed, kept)


def test_equals_a_plain_count(spark, odd):
    texts = [r.text for r in spark.read.parquet(f"{odd}/documents.parquet").limit(300).collect()]
    texts += [None, "", "\n\n", " a\n a\na\n", "é🙂 x\n" * 30, "a b c d e f g h " * 2, " ".join(map(str, range(40))) + "\n#*$%&|<>", "x" * 9000]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, n_words int")
    rows = repetition_measures(frame).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[1:] == plain(texts[r.doc_id]), r.doc_id


def test_empty_table(spark):
    assert repetition_measures(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
