"""Language prediction: the forward sum against all segmentations, and held-out accuracy."""

import itertools
import os

import numpy as np
import pyarrow as pa
import pytest

from estatelens.llm.language import SCALE, UNKNOWN, LanguageModel, _Lattice, _long_word_score, _Scorer, held_out, language_report, predicted_languages, train
from estatelens.llm.text_arrays import code_range_hashes


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_forward_sums_all_segmentations():
    texts, words = ["a", "b", "ab", "ba", "aba"], ["abab", "a", "caba", "bb", "ab"]
    hashes = np.array([code_range_hashes(np.array([ord(c) for c in t], np.uint32), np.array([0]), np.array([len(t)]))[0] for t in texts])
    order = np.argsort(hashes)
    chances = np.array([[0.1, 0.3], [0.2, 0.1], [0.3, 0.2], [0.25, 0.15], [0.15, 0.25]])

    def plain(word):
        total = np.zeros(2)
        for cuts in itertools.product([0, 1], repeat=len(word) - 1):
            edges = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(word)]
            parts = [word[a:b] for a, b in zip(edges, edges[1:])]
            total += np.prod([chances[texts.index(p)] if p in texts else np.full(2, UNKNOWN * (len(p) == 1)) for p in parts], axis=0)
        return total

    got = _Lattice(words, hashes[order], 3).scores(chances[order])
    np.testing.assert_allclose(got, [np.log(plain(w) * SCALE ** len(w)) for w in words])
    model = LanguageModel(["x", "y"], hashes[order], chances[order], 3)
    np.testing.assert_allclose([_long_word_score(w, model) for w in words], got)
    long = "abacb" * 40  # a run of letters without spaces
    np.testing.assert_allclose(_long_word_score(long, model), _Lattice([long], hashes[order], 3).scores(chances[order])[0])


def test_scores_do_not_depend_on_words_seen(spark, path, sf0001):
    model = train(spark.read.parquet(f"{sf0001}/documents.parquet"), path, sample_rows=50)
    texts = pa.array(["the quick brown fox " + "letters" * 15, "und der " * 9])
    scorer = _Scorer(model)
    first, again = scorer.predict(texts), scorer.predict(texts)
    assert first[0] == again[0] and (first[1] == again[1]).all()


def test_report_without_documents_or_labels(spark, tmp_path, path):
    frame = spark.createDataFrame([(i, "some words", None) for i in range(5)], "doc_id bigint, text string, lang string")
    for name, rows in (("empty", frame.limit(0)), ("unlabelled", frame)):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        got = language_report(spark, f"{tmp_path}/{name}").collect()
        assert len(got) == rows.count() and all((r.lang_pred, r.score) == ("und", 0) for r in got)


def test_held_out_accuracy_and_odd_texts(spark, path, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = train(docs.where(~held_out()), path, sample_rows=300)
    rows = predicted_languages(docs, model).where(held_out()).join(docs.select("doc_id", "lang"), "doc_id").where("lang IS NOT NULL").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.97 and all(0 <= r.score <= 1 for r in rows)
    odd = [None, "", " \n", "123 ... !", "é" * 9000, "the " * 5000, "🙂 a"]
    frame = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(odd)], "doc_id bigint, text string, lang_pred string")
    got = {r.doc_id: r for r in predicted_languages(frame, model).collect()}
    assert [got[i].lang_pred == "und" for i in range(7)] == [True] * 4 + [False] * 3 and all(got[i].score == 0 for i in range(4))
    assert predicted_languages(frame.limit(0), model).collect() == []


def test_no_labels(spark, path):
    with pytest.raises(ValueError):
        train(spark.createDataFrame([(1, "a", None)], "doc_id bigint, text string, lang string"), path)
