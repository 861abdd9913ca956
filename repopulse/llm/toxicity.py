"""Score documents for toxicity with averaged subword vectors.

A word is the mean of the vectors of its character n-grams, a passage of a few
words the mean of its words, and a linear softmax turns that into a probability.
Every run of neighbouring words is a passage, so that a score does not depend on
how many words come before. Long words, such as whole sentences of a language
written without spaces, are cut into overlapping parts that count as words.
Vectors and softmax are trained together, in numpy, on a bounded sample of labelled
documents. A misspelt or unseen word shares n-grams with known ones and so their
vectors.

Only parts of a toxic document are toxic. Training therefore takes, of each toxic
document, its most toxic passage, and of each clean one all of them; a document's
score is that of its most toxic passage.

Every input row gives one result row. A null or empty text scores as a passage
without any words. Without labels of both kinds all scores are 0.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.labelled import fold, labelled_sample
from repopulse.llm.texts import read_documents, whole_text
from repopulse.sources.tables import read_table

ROWS_PER_CLASS = 1_500
BUCKETS = 1 << 16
DIMENSIONS = 8
PASSAGE_WORDS = 2
STEPS = 60
LEARNING_RATE = 5
MOMENTUM = 0.9
THRESHOLD = 0.7
CACHED_WORDS = 500_000
PART_LETTERS = 62
# One less than the longest n-gram, so that a cut leaves every n-gram whole in one part.
SHARED_LETTERS = 4
NOT_WORD = re.compile(r"\W+")


def words_of(text: str) -> list[str]:
    """Lower-case words between white space, with long ones in parts."""
    words = text.lower().split()
    if max(map(len, words), default=0) <= PART_LETTERS:
        return words
    return [part for word in words for part in word_parts(word)]


def word_parts(word: str) -> list[str]:
    if len(word) <= PART_LETTERS:
        return [word]
    letters = NOT_WORD.sub("", word)
    starts = range(0, max(1, len(letters) - SHARED_LETTERS), PART_LETTERS - SHARED_LETTERS)
    return [letters[start : start + PART_LETTERS] for start in starts]


def subwords(word: str) -> list[int]:
    """Hashed character n-grams of a word, three to five long, with marks at its ends."""
    word = f"<{NOT_WORD.sub('', word)}>"
    return [
        zlib.crc32(word[i : i + n].encode()) % BUCKETS for n in (3, 4, 5) for i in range(max(1, len(word) - n + 1))
    ]


@dataclass
class ToxicityModel:
    """What scoring needs: each subword's vector times the softmax, and the bias."""

    weights: np.ndarray
    bias: float


class WordWeights(dict):
    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        weight = self[word] = float(self.weights[subwords(word)].mean())
        return weight


def passage_means(values: np.ndarray) -> np.ndarray:
    """Means of all passages; a text too short for one has a single passage, which counts as a full one."""
    values = np.pad(values, (0, max(0, PASSAGE_WORDS - len(values))))
    return np.convolve(values, np.ones(PASSAGE_WORDS), "valid") / PASSAGE_WORDS


def top_passage(text: str, weights: WordWeights, bias: float) -> float:
    words = words_of(text)
    if not words:
        return bias
    return float(passage_means(np.fromiter(map(weights.__getitem__, words), np.float64, len(words))).max()) + bias


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(sample: pd.DataFrame, seed: int = 7) -> ToxicityModel:
    """Fit on columns ``text`` and ``label``.

    Vectors start from how much more often toxic documents hold a subword than clean
    ones do, and descend from there with momentum. Steps follow the plain gradient,
    so that subwords of a single document, which would be learnt by heart, move little.
    """
    if sample.label.nunique() < 2:
        return ToxicityModel(np.zeros(BUCKETS), -30.0)
    toxic = sample.label.to_numpy() == 1
    texts = [words_of(text) or [""] for text in sample.text]
    numbers = {word: i + 1 for i, word in enumerate(sorted({word for words in texts for word in words}))}
    # Word 0 fills up texts too short for a passage; it has no subwords and weighs nothing.
    grams = [np.array(found, np.int32) for found in ([], *map(subwords, numbers))]
    sizes = np.array([max(len(found), 1) for found in grams])
    of_word = np.repeat(np.arange(len(grams), dtype=np.int32), [len(found) for found in grams])
    gram = np.concatenate(grams)
    passages = []
    for words in texts:
        ids = np.array([numbers[word] for word in words])
        ids = np.pad(ids, (0, max(0, PASSAGE_WORDS - len(ids))))
        passages.append(np.lib.stride_tricks.sliding_window_view(ids, PASSAGE_WORDS))
    owner = np.repeat(np.arange(len(texts)), [len(ids) for ids in passages])
    passages = np.concatenate(passages)
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    clean = np.flatnonzero(~toxic[owner])

    rng = np.random.default_rng(seed)
    softmax = rng.normal(0, 1, DIMENSIONS)
    softmax /= np.linalg.norm(softmax)
    share = {}
    for label in (True, False):
        held = [np.unique(ids[ids > 0]) for ids in np.split(passages, first[1:])]
        words = np.bincount(np.concatenate([ids for ids, is_toxic in zip(held, toxic) if is_toxic == label]), minlength=len(grams))
        share[label] = np.bincount(gram, words[of_word], BUCKETS) / (toxic == label).sum() + 1 / toxic.sum()
    excess = np.maximum(np.log(share[True] / share[False]), 0)
    vectors = rng.normal(0, 0.01, (BUCKETS, DIMENSIONS)) + 2 * excess[:, None] * softmax
    bias, speed, bias_speed = -2.0, np.zeros_like(vectors), 0.0
    for _ in range(STEPS):
        words = np.bincount(of_word, (vectors @ softmax)[gram], len(grams)) / sizes
        logits = words[passages].mean(1) + bias
        positive = np.flatnonzero(toxic[owner] & (logits >= np.maximum.reduceat(logits, first)[owner]))
        error = np.zeros(len(passages))
        error[positive] = (_sigmoid(logits[positive]) - 1) / len(positive)
        error[clean] = _sigmoid(logits[clean]) / len(clean)
        of_words = np.bincount(passages.ravel(), np.repeat(error / PASSAGE_WORDS, PASSAGE_WORDS), len(grams))
        of_words[0] = 0
        of_grams = np.bincount(gram, (of_words / sizes)[of_word], BUCKETS)
        speed = MOMENTUM * speed + of_grams[:, None] * softmax
        bias_speed = MOMENTUM * bias_speed + error.sum()
        softmax = softmax - of_grams @ vectors
        vectors -= LEARNING_RATE * speed
        bias -= bias_speed / 2
    weights = vectors @ softmax
    known = WordWeights(weights)
    top = np.array([top_passage(text, known, bias) for text in sample.text])
    # The middle between what nearly all clean and nearly all toxic documents score is the threshold.
    middle = (np.quantile(top[~toxic], 0.99) + np.quantile(top[toxic], 0.05)) / 2
    return ToxicityModel(weights, bias - middle + np.log(THRESHOLD / (1 - THRESHOLD)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, kept: list[str]) -> DataFrame:
    """The columns ``kept`` of every row, and ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        weights = WordWeights(model.weights)
        for batch in batches:
            top = np.array([top_passage(text.as_py(), weights, model.bias) for text in batch.column("whole")], np.float64)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(_sigmoid(top))], names=["row", "score"])

    rows = docs.select(F.struct(*kept).alias("row"), whole_text().alias("whole"))
    return rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, score double")


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column) -> ToxicityModel:
    return train(labelled_sample(docs, labels, "toxic", usable, ROWS_PER_CLASS))


def remove_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``."""
    return score_toxicity(docs, model, docs.columns).where(F.col("score") < threshold).select("row.*")


def held_out(doc_id: Column) -> Column:
    """A third of the documents, whose labels are not learnt from."""
    return fold(doc_id, 3) == 1


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from two thirds of the labels."""
    docs = read_documents(spark, tables_dir)
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"), ~held_out(F.col("doc_id")))
    return score_toxicity(docs, model, ["doc_id"]).select(
        "row.doc_id",
        held_out(F.col("row.doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
