"""Bounded samples of labelled documents for fitting a classifier."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Longer texts are scored like any other but not learnt from, which bounds the sample's size.
MAX_CHARACTERS = 20_000


def fold(doc_id: Column, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, from its id alone."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows_per_class: int) -> pd.DataFrame:
    """(text, label) of at most ``rows_per_class`` documents of each class 0 and 1.

    ``usable`` selects rows of ``labels``. The choice follows a hash of the id, so
    that it is the same in every run.
    """
    known = labels.where(usable & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = [
        known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for value in (0, 1)
    ]
    texts = docs.select("doc_id", "text").where(F.length("text").between(1, MAX_CHARACTERS))
    # An id that many rows repeat counts once, with one of its texts.
    rows = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    found = rows.toPandas()
    return found.sort_values(["doc_id", "label"], ignore_index=True)[["text", "label"]]
