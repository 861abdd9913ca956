"""Score documents for quality by their nearest labelled neighbours.

A text is a bag of hashed character pairs and of words that repeat the one before.
Singular vectors of a bounded labelled sample turn the bag into a short latent
vector. The sample's vectors go to every worker; each document is compared with
all of them, block by block, and its nearest neighbours vote with their labels,
weighted by cosine similarity.

Every input row gives one result row. A null or empty text has a zero vector, is
equally near to all of the sample and scores the share of label 1 in it. Without
any labels all scores are 0.
"""

from __future__ import annotations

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
PAIRS = 2_048
TERMS = PAIRS + 1
DIMENSIONS = 48
NEIGHBOURS = 15
SHARPNESS = 8
THRESHOLD = 0.7
BLOCK = 256
BYTES_AT_ONCE = 1 << 20


def term_weights(text: bytes) -> np.ndarray:
    """Square roots of the terms' shares, a vector of length 1 unless the text has no terms."""
    counts = np.zeros(TERMS)
    codes = np.frombuffer(text, np.uint8)
    for at in range(0, max(len(codes) - 1, 0), BYTES_AT_ONCE):
        part = codes[at : at + BYTES_AT_ONCE + 1].astype(np.int32)
        counts[:PAIRS] += np.bincount((part[:-1] * 67 + part[1:]) % PAIRS, minlength=PAIRS)
    words = text.split()
    # A repeated word weighs as much as its characters would.
    counts[PAIRS] = 6 * sum(map(bytes.__eq__, words, words[1:]))
    return np.sqrt(counts / max(counts.sum(), 1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass
class LabelledVectors:
    """The way into latent space, and the sample's vectors there with their labels."""

    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def latent(self, terms: np.ndarray) -> np.ndarray:
        known = terms.any(axis=1, keepdims=True)
        return _unit(((terms - self.centre) * known) @ self.axes)

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Each row's share of label 1 among its neighbours, by weight."""
        if not len(self.labels):
            return np.zeros(len(terms))
        latent = self.latent(terms)
        near = latent @ self.vectors.T
        count = min(NEIGHBOURS, len(self.labels))
        best = np.argpartition(-near, count - 1, axis=1)[:, :count]
        weights = np.clip(np.take_along_axis(near, best, 1), 1e-3, 1) ** SHARPNESS
        votes = (weights * self.labels[best]).sum(1) / weights.sum(1)
        return np.clip(np.where(latent.any(axis=1), votes, self.labels.mean()), 0, 1)


def fit(sample: pd.DataFrame) -> LabelledVectors:
    """Latent vectors of columns ``text`` and ``label``."""
    terms = np.array([term_weights(text.encode()) for text in sample.text], np.float32).reshape(-1, TERMS)
    centre = terms.mean(axis=0) if len(terms) else np.zeros(TERMS, np.float32)
    centred = terms - centre
    _, axes = np.linalg.eigh(centred.T @ centred)
    found = LabelledVectors(centre, axes[:, -DIMENSIONS:], np.zeros((0, DIMENSIONS)), sample.label.to_numpy(np.float64))
    found.vectors = found.latent(terms)
    return found


def score_quality(docs: DataFrame, labelled: LabelledVectors) -> DataFrame:
    """(doc_id, score) of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(labelled)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                terms = np.array([term_weights(text.as_py()) for text in part.column("text")], np.float32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(shared.value.scores(terms), pa.float64())], names=["doc_id", "score"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", whole_text().cast("binary").alias("text"))
    return rows.mapInArrow(score, f"doc_id {kind}, score double")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, whose labels are not learnt from."""
    return fold(doc_id, 4) == 2


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, learnt from three quarters of the labels."""
    docs = read_documents(spark, tables_dir)
    labels = read_table(spark, tables_dir, "labels")
    sample = labelled_sample(docs, labels, "quality", ~held_out(F.col("doc_id")), ROWS_PER_CLASS)
    return score_quality(docs, fit(sample)).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
