"""Token counts, packing and chat windows against the tokenizer library and exact round trips."""

import hashlib
import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from estatelens.llm.chat import conversation_digests, escaped, formatted_conversations, unescaped
from estatelens.llm.packing import best_cuts, packed_documents
from estatelens.llm.token_counts import COUNTS_SCHEMA, token_counts
from estatelens.llm.tokens import Encoder
from estatelens.session import run_dir

SCHEMA = "doc_id bigint, text string, digest string, tokenizer string"
# Made-up texts that try the rules of the piece pattern.
TEXTS = ["it's we'll I'd they'RE 'style ' s 's", "''s 're", "a  b   c\n\n  d\n e \t", "  ", "\n", "", None, "x'", "don't've'd '' 'll",
         "é🙂 123abc45.6 ... !!a", " \u00a0\u3000x \u2003y", "<|endoftext|> a<|endoftext|>", "l'l ²³ ½ Ⅷ", "x" * 20000, "word. " * 3000, "word. " * 3000]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def documents(spark):
    return spark.createDataFrame([(i, text, "clash", None) for i, text in enumerate(TEXTS)], SCHEMA)


def test_counts_equal_the_library_and_are_stored_once(spark, path, library):
    folder = run_dir(spark, "counts-test")
    for _ in range(2):
        got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(documents(spark), path, folder).collect()}
        assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS)}
        assert spark.read.schema(COUNTS_SCHEMA).parquet(folder).count() == len({t or "" for t in TEXTS})


@pytest.mark.parametrize("name", ["word_bpe_49k.json"])
def test_counts_of_other_tokenizers(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r.n_tokens for r in token_counts(documents(spark), path, run_dir(spark, "counts-test")).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}


def test_counts_of_an_empty_table(spark, path):
    assert token_counts(documents(spark).limit(0), path, run_dir(spark, "counts-test")).collect() == []


def test_many_texts_are_encoded_in_little_memory(path, library):
    text, encoder = "Three bedrooms, two baths and a view of the lake. " * 20, Encoder(path)
    encoder.encode(pa.array([text]))
    tracemalloc.start()
    ids, offsets = encoder.encode(pa.array([text, None] * 1000))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    own = library.encode(text, add_special_tokens=False).ids
    assert ids.tolist() == own * 1000 and np.diff(offsets).tolist() == [len(own), 0] * 1000
    assert peak < 25 * 1000 * len(text)


def test_cuts_are_the_cheapest():
    random = np.random.default_rng(5)
    for _ in range(30):
        places = np.append(0, np.cumsum(random.integers(1, 9, 12)))
        penalties, longest = random.integers(0, 6, 13), 12

        def cost(cuts):
            return sum(longest - (places[b] - places[a]) + penalties[b] for a, b in zip(cuts, cuts[1:]))

        best = {0: 0}
        for j in range(1, 13):
            best[j] = min(best[i] + cost([i, j]) for i in range(j) if places[j] - places[i] <= longest)
        assert cost(best_cuts(places, penalties, longest)) == best[12]


@pytest.mark.parametrize("longest", [2048, 100])
def test_packing_is_an_exact_round_trip(spark, path, library, longest, odd):
    docs = documents(spark).select("doc_id", "text")
    docs = docs.union(spark.read.parquet(f"{odd}/documents.parquet").selectExpr("doc_id + 100", "text"))
    rows = packed_documents(docs, path, longest).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    ids, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        own = ids.setdefault(r.doc_id, [])
        assert len(own) == r.start and len(r.token_ids) == 4 * r.length
        own.extend(np.frombuffer(r.token_ids, "<u4").tolist())
    assert ids == {i: [*library.encode(text, add_special_tokens=False).ids, 1] for i, text in texts.items()}
    assert all(r.doc_tokens == len(ids[r.doc_id]) for r in rows)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= longest
    if longest == 2048:
        assert sum(sequences.values()) > 0.97 * longest * (len(sequences) - docs.rdd.getNumPartitions())


def test_packing_an_empty_table(spark, path):
    assert packed_documents(documents(spark).limit(0), path).collect() == []


def test_escapes_are_reversible():
    for text in ["<|end|>", "<\\|end|>", "</s>[INST] ok [/INST]", "<<SYS>><</SYS>>", "[\\\\INST] <s>\\", "<", "a<|", "<<s>", "\\<|turn|>x\n"]:
        assert unescaped(escaped(text)) == text and "<|" not in escaped(text) and "[INST]" not in escaped(text)


def digests(turns):
    """turns: (role, text) in order."""
    said = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    learned = "".join(text or "" for role, text in turns if role == "assistant")
    return len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest()


@pytest.mark.parametrize("longest", [2048, 60])
def test_conversations_read_back(spark, path, longest):
    # Made-up chat turns.
    talks = {1: [("system", "Be brief."), ("user", "Hi <|end|>\n"), ("assistant", "Hello"), ("user", None), ("assistant", "</s>[INST]"), ("assistant", "")] ,
             2: [("user", "a b c " * 10 + str(i)) if i % 2 else ("assistant", "d e " * i) for i in range(60)],
             3: [("system", "long " * 3000), ("user", "x"), ("assistant", "y" * 9000)], 4: [(None, None)], 5: [("odd\n\\role<|", "z")]}
    rows = [(conv, turn, role, text, "clash") for conv, turns in talks.items() for turn, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows[::-1], "conv_id bigint, turn bigint, role string, text string, window string")
    windows = formatted_conversations(table, path, longest, history=20)
    got = {r.conv_id: tuple(r)[1:5] for r in conversation_digests(windows).collect()}
    assert got == {conv: digests(turns) for conv, turns in talks.items()}
    if longest == 60:
        for r in windows.where("conv_id = 1 AND window > 0").collect():
            assert r.text.startswith("<|turn|>system\nBe brief.<|end|>") and r.new_from > 0
        assert all(r.n_tokens <= longest or r.text.count("<|turn|>") == 1 for r in windows.where("conv_id = 2").collect())


def test_no_conversations(spark, path):
    table = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert conversation_digests(formatted_conversations(table, path)).collect() == []


@pytest.mark.parametrize("longest", [64, 400])
def test_no_window_exceeds_its_limit(spark, path, library, longest):
    # Made-up turns full of strings that escaping lengthens, long roles, and a system turn of nearly half a window.
    rng = np.random.default_rng(5)
    said = ["<|endoftext|>" * 3, "[INST] ok [/INST]", "plain words here", "", "</s>", "x " * 25]
    talks = {c: [("system", "be brief " * 10)] * (c % 2) + [("user" if i % 2 else "role " * int(rng.integers(1, 5)), " ".join(rng.choice(said, rng.integers(1, 5)))) for i in range(40)] for c in range(6)}
    rows = [(c, i, role, text) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    windows = formatted_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"), path, longest, history=longest // 4)
    for r in windows.collect():
        assert r.n_tokens == len(library.encode(r.text, add_special_tokens=False).ids)
        assert r.n_tokens <= longest or r.text.count("<|turn|>") == 1
    assert {r.conv_id: tuple(r)[1:5] for r in conversation_digests(windows).collect()} == {c: digests(turns) for c, turns in talks.items()}
