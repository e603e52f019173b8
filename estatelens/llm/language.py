"""Language of texts from the pieces of their words, summed over all ways to cut them.

Each language gives every piece of a fixed public vocabulary a probability.  A word's probability is the
sum over all its segmentations into pieces (forward algorithm), and a text's is the product over its
words.  Words recur, so each distinct word is worked out once and remembered.  Words are runs of letters
with A-Z in lower case; digits and punctuation, which all languages share, only separate them.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.text_arrays import LOWER, Words, code_range_hashes, pieces, utf8

#: Words up to this many characters are scored together, longer ones one by one.  For learning, these are cut.
SHORT_WORD = 32
#: Probability of a character that no piece holds, and factor per character that keeps sums in range.
UNKNOWN, SCALE = 1e-7, 30.0
#: Most words that a task remembers, and most scores it holds for them.
SLOTS, SCORES = 1 << 21, 1 << 23
UNDETERMINED = "und"

_NO_LETTER = np.ones(256, bool)
_NO_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def vocabulary(path: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all text pieces of a sentencepiece vocabulary in ascending order, and their lengths."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    texts = [text for text in texts if text]
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    sizes = np.array([len(text) for text in texts])
    hashes = code_range_hashes(codes, np.cumsum(sizes) - sizes, np.cumsum(sizes))
    order = np.argsort(hashes)
    return hashes[order], sizes[order]


class _Lattice:
    """All pieces within a set of words, by where they end and how long they are."""

    def __init__(self, words: list[str], piece_hashes: np.ndarray, longest_piece: int):
        self.order = np.argsort([-len(word) for word in words], kind="stable")
        ordered = [words[i] for i in self.order]
        self.sizes = np.array([len(word) for word in ordered], np.int64)
        codes = np.frombuffer("".join(ordered).encode("utf-32-le"), np.uint32)
        starts = np.cumsum(self.sizes) - self.sizes
        arcs, firsts = [], []
        for end in range(1, int(self.sizes.max(initial=0)) + 1):
            reach = int(np.searchsorted(-self.sizes, -end, side="right"))  # words that are long enough
            for length in range(1, min(end, longest_piece) + 1):
                arcs.append((end, length))
                firsts.append(starts[:reach] + end - length)
        reaches = [len(first) for first in firsts]
        first = np.concatenate([np.zeros(0, np.int64), *firsts])
        hashes = code_range_hashes(codes, first, first + np.repeat([length for _, length in arcs], reaches).astype(np.int64))
        place = np.minimum(np.searchsorted(piece_hashes, hashes), len(piece_hashes) - 1)
        found = np.where(piece_hashes[place] == hashes, place, -1)
        #: For each end and length of an arc, the piece there in every word that is long enough, or -1.
        self.pieces = dict(zip(arcs, np.split(found, np.cumsum(reaches)[:-1])))

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Scaled sums over all segmentations of each prefix: [word, length, language]."""
        sums = np.zeros((len(self.sizes), int(self.sizes.max(initial=0)) + 1, chances.shape[1]))
        sums[:, 0] = 1.0
        for (end, length), found in self.pieces.items():
            sums[: len(found), end] += sums[: len(found), end - length] * self._arc(found, length, chances)
        return sums

    @staticmethod
    def _arc(found: np.ndarray, length: int, chances: np.ndarray) -> np.ndarray:
        known = chances[found]
        known[found < 0] = UNKNOWN if length == 1 else 0.0
        return known * SCALE ** length

    def expected(self, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is used by each language, over all segmentations of the counted words."""
        ahead, counts = self.forward(chances), counts[self.order]
        rows = np.arange(len(self.sizes))
        behind = np.zeros_like(ahead)
        behind[rows, self.sizes] = 1.0
        weight = counts / ahead[rows, self.sizes]
        used = np.zeros_like(chances)
        for (end, length), found in reversed(self.pieces.items()):
            n = len(found)
            arc = self._arc(found, length, chances)
            share = ahead[:n, end - length] * arc * behind[:n, end]
            np.add.at(used, found[found >= 0], (share * weight[:n])[found >= 0])
            behind[:n, end - length] += arc * behind[:n, end]
        return used

    def scores(self, chances: np.ndarray) -> np.ndarray:
        """Logarithm of each word's scaled probability in each language, in the order given."""
        out = np.empty((len(self.sizes), chances.shape[1]))
        out[self.order] = np.log(self.forward(chances)[np.arange(len(self.sizes)), self.sizes])
        return out


@dataclass
class LanguageModel:
    languages: list[str]
    piece_hashes: np.ndarray
    chances: np.ndarray  # [piece, language]
    longest_piece: int


def _long_word_score(word: str, model: LanguageModel) -> np.ndarray:
    """The score of _Lattice for one word of any length: only the last few sums of the forward pass are held."""
    codes, reach = np.frombuffer(word.encode("utf-32-le"), np.uint32), model.longest_piece
    lengths = np.arange(1, reach + 1)
    recent, lost = np.zeros((reach, len(model.languages))), np.zeros(len(model.languages))
    recent[0] = 1.0
    for block in range(0, len(codes), 1024):
        ends = np.arange(block, min(block + 1024, len(codes)))[:, None] + 1
        starts = ends - lengths
        inside = starts >= 0
        hashes = code_range_hashes(codes, np.maximum(starts, 0).ravel(), np.broadcast_to(ends, starts.shape).ravel()).reshape(starts.shape)
        place = np.minimum(np.searchsorted(model.piece_hashes, hashes), len(model.piece_hashes) - 1)
        known = inside & (model.piece_hashes[place] == hashes)
        arcs = np.where(known[..., None], model.chances[place], 0.0)
        arcs[:, 0][~known[:, 0]] = UNKNOWN
        arcs *= (SCALE ** lengths)[:, None]
        for arc in arcs:
            total = (recent * arc).sum(axis=0)
            recent[1:] = recent[:-1] / total
            recent[0] = 1.0
            lost += np.log(total)
    return lost


def _parts(word: str) -> list[str]:
    word = "▁" + word
    return [word[i: i + SHORT_WORD] for i in range(0, len(word), SHORT_WORD)]


class _Scorer:
    """Scores texts in one task, remembering the words seen."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.slots = min(SLOTS, 1 << (SCORES // max(1, len(model.languages))).bit_length() - 1)
        self.keys, self.known = np.zeros(self.slots, np.uint64), np.zeros((self.slots, len(model.languages)), np.float32)

    def word_scores(self, data: np.ndarray, words: Words) -> np.ndarray:
        hashes = words.hashes()
        slots = hashes & np.uint64(self.slots - 1)
        scores = self.known[slots].astype(np.float64)
        new = np.flatnonzero(self.keys[slots] != hashes)
        if len(new):
            distinct, first, place = np.unique(hashes[new], return_index=True, return_inverse=True)
            first, raw = new[first], data.tobytes()
            texts = ["▁" + raw[a:b].decode() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
            short = np.array([len(text) <= SHORT_WORD for text in texts])
            found = np.zeros((len(texts), self.known.shape[1]), np.float32)  # as remembered, so a word's score never changes
            lattice = _Lattice([text for text, is_short in zip(texts, short) if is_short], self.model.piece_hashes, self.model.longest_piece)
            found[short] = lattice.scores(self.model.chances)
            for i in np.flatnonzero(~short):
                found[i] = _long_word_score(texts[i], self.model)
            scores[new] = found[place]
            own = distinct & np.uint64(self.slots - 1)
            _, kept = np.unique(own, return_index=True)  # of new words with one slot, the first
            self.keys[own[kept]], self.known[own[kept]] = distinct[kept], found[kept]
        return scores

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        if not self.model.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        data, offsets = utf8(texts)
        data = LOWER[data]
        words = Words(data, offsets, _NO_LETTER)
        sums = np.zeros((len(words) + 1, len(self.model.languages)))
        np.cumsum(self.word_scores(data, words), axis=0, out=sums[1:])
        totals = np.diff(sums[words.first], axis=0)
        chances = np.exp(totals - totals.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        best = chances.argmax(axis=1)
        return [self.model.languages[i] if ok else UNDETERMINED for i, ok in zip(best, letters)], np.where(letters, chances.max(axis=1), 0.0)


def train(labelled: DataFrame, vocabulary_path: str, sample_rows: int = 1500, rounds: int = 3) -> LanguageModel:
    """Learn piece probabilities per language by expectation maximisation.

    labelled holds doc_id, text and lang; rows without text or lang are left out.  About sample_rows
    documents, chosen by a hash of doc_id and as many of each language as there are, are learned from;
    every language that occurs is learned.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        raise ValueError("no labelled text to learn a language from")
    chance = F.lit(0.0)
    for language in languages:
        chance = F.when(F.col("lang") == language, F.lit(sample_rows / len(languages) / sizes[language])).otherwise(chance)
    drawn = F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.lit(1 << 30)) < chance * (1 << 30)
    least = labelled.groupBy("lang").agg(F.min("doc_id").alias("least"))  # every language keeps one document at least
    sample = labelled.join(F.broadcast(least), "lang").where(drawn | (F.col("doc_id") == F.col("least")))
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = sample.select("lang", F.explode(F.split(lower, r"[\x00-\x60\x7B-\x7F]+")).alias("word")).where("word <> ''")
    counted = words.groupBy("lang", "word").count().toArrow()

    column = {language: i for i, language in enumerate(languages)}
    place: dict[str, int] = {}
    rows, columns, amounts = [], [], []
    for language, word, count in zip(*(counted.column(name).to_pylist() for name in ("lang", "word", "count"))):
        for part in _parts(word):
            rows.append(place.setdefault(part, len(place)))
            columns.append(column[language])
            amounts.append(count)
    counts = np.zeros((len(place), len(languages)))
    np.add.at(counts, (rows, columns), amounts)

    hashes, lengths = vocabulary(vocabulary_path)
    longest_piece = int(lengths.max())
    lattice = _Lattice(list(place), hashes, longest_piece)
    start = 20.0 ** -lengths.astype(float)
    chances = np.repeat((start / start.sum())[:, None], len(languages), axis=1)
    for _ in range(rounds):
        used = lattice.expected(chances, counts)
        used += 0.01 * used.mean(axis=1, keepdims=True) + 1e-3
        chances = used / used.sum(axis=0)
    return LanguageModel(languages, hashes, chances, longest_piece)


def no_language() -> LanguageModel:
    """The model of a corpus without labels: every text is undetermined."""
    return LanguageModel([], np.zeros(0, np.uint64), np.zeros((0, 0)), 0)


def predicted_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text: doc_id, lang_pred and score, the chance of that language from 0 to 1.

    Only the text is looked at; other columns are ignored.  A text that is null or has no letter is
    ``und`` with score 0.
    """

    def predicted(batches):
        scorer = _Scorer(model)
        for batch in pieces(batches):
            languages, scores = scorer.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(languages, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(predicted, "doc_id bigint, lang_pred string, score double")


def held_out() -> Column:
    """A fixed fifth of all documents, by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def language_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Predicted language of every document, by a model that has not seen the held-out fifth.

    Without any labelled text to learn from, all documents are undetermined.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    labelled = documents.where(~held_out() & F.col("text").isNotNull() & F.col("lang").isNotNull())
    model = no_language() if labelled.isEmpty() else train(labelled, path)
    return predicted_languages(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
