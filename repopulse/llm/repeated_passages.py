"""Remove passages that an earlier document already has.

Winnowing picks anchors, short runs of words, so that any two equal windows of
``WINDOW`` words hold an equal anchor. Documents are joined on the anchors they share.
Each match is extended to both sides as far as windows with that anchor reach, some 80
words at most. Where such a part equals one of an earlier document as a whole, all of it
is a match. Where an anchor's parts differ, the match ends somewhere inside, and the
windows of each different part are compared to find out where. Matches that overlap make
one maximal repeat; the later document loses all its words.

A passage that very many documents share never makes pairs of them: each part and each
window is compared with its first document alone, found by an aggregation that starts in
every map task, and parts that are equal go on as one. Equality is that of 128-bit hashes.

A null or empty text has no words. A document without a ``doc_id`` has no place in
the order; it loses nothing and takes nothing from others. Rows that repeat a
``doc_id`` with the same text are one document and get one result row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.rolling import anchored_runs, run_hashes, second_hashes
from repopulse.llm.texts import read_documents, stored, whole_text

WINDOW = 50
SEED = 16


def word_hashes(text: bytes) -> np.ndarray:
    words = np.array([*text.split(), b""], dtype=object)[:-1]
    return pd.util.hash_array(words, categorize=False) if len(words) else np.empty(0, np.uint64)


def document_parts(docs: DataFrame, window: int) -> DataFrame:
    """(anchor, left, right, n, doc_id, start): the text around each anchor, as ``n`` windows from ``start``.

    ``left`` and ``right`` are hashes of the first and the last window, which overlap: parts that
    agree in them and in ``n`` are equal.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text"):
                words = word_hashes(text.as_py())
                anchors, first, last = anchored_runs(run_hashes(words, SEED), window, SEED)
                left, right = run_hashes(words, window)[first], second_hashes(words, window)[last]
                found.append((anchors, left, right, last - first + 1, first))
            if found:
                rows = np.repeat(np.arange(len(found)), [len(columns[0]) for columns in found])
                anchors, left, right, n, start = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(pa.array(hashes.view(np.int64)) for hashes in (anchors, left, right)),
                        pa.array(n, pa.int32()),
                        batch.column("doc_id").take(pa.array(rows)),
                        pa.array(start, pa.int32()),
                    ],
                    names=["anchor", "left", "right", "n", "doc_id", "start"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.where(F.col("doc_id").isNotNull()).select("doc_id", whole_text().cast("binary").alias("text"))
    return rows.mapInArrow(run, f"anchor bigint, left bigint, right bigint, n int, doc_id {kind}, start int")


def shared(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The ``keys`` that several documents have, and the ``first`` of those."""
    first, last = F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    return rows.groupBy(keys).agg(first, last).where(F.col("first") < F.col("last")).drop("last")


def later_matches(rows: DataFrame, keys: list[str]) -> DataFrame:
    """(doc_id, start, n) of the rows that a document with a smaller id has too."""
    return rows.join(shared(rows, keys), keys).where(F.col("doc_id") > F.col("first")).select("doc_id", "start", "n")


def differing_windows(docs: DataFrame, parts: DataFrame, window: int) -> DataFrame:
    """(left, right, n, doc_id, start): each window, by both its hashes, of the parts whose anchor has several.

    Of equal parts only that of the first document counts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, wanted in zip(*(batch.column(name) for name in ("doc_id", "text", "wanted"))):
                words = word_hashes(text.as_py())
                starts, counts = (wanted.values.field(i).to_numpy() for i in (0, 1))
                starts = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                starts = np.unique(starts[starts + window <= len(words)])
                yield pa.RecordBatch.from_arrays(
                    [
                        *(pa.array(hashes(words, window)[starts].view(np.int64)) for hashes in (run_hashes, second_hashes)),
                        pa.repeat(pa.scalar(1, pa.int32()), len(starts)),
                        pa.repeat(doc_id, len(starts)),
                        pa.array(starts, pa.int32()),
                    ],
                    names=["left", "right", "n", "doc_id", "start"],
                )

    first = stored(parts.groupBy("anchor", "left", "right", "n").agg(F.min(F.struct("doc_id", "start")).alias("first")), "first-parts")
    several = first.groupBy("anchor").agg(F.count(F.lit(1)).alias("parts")).where(F.col("parts") > 1)
    wanted = first.join(several, "anchor").groupBy("first.doc_id").agg(F.collect_list(F.struct("first.start", "n")).alias("wanted"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", whole_text().cast("binary").alias("text")).join(wanted, "doc_id")
    return rows.mapInArrow(run, f"left bigint, right bigint, n int, doc_id {kind}, start int")


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, found): windows that a document with a smaller id has too, as runs of ``n`` from ``start``, in words."""
    every = stored(document_parts(docs, window), "parts")
    parts = stored(every.join(shared(every, ["anchor"]).drop("first"), "anchor"), "shared-parts")
    windows = stored(differing_windows(docs, parts, window), "differing-windows")
    matches = later_matches(parts, ["anchor", "left", "right", "n"]).union(later_matches(windows, ["left", "right"]))
    return stored(matches.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("found")), "repeated-windows")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of every row; ``kept`` has the words that stay, a space between them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, found in zip(batch.column("text"), batch.column("found")):
                words = text.as_py().split()
                change = np.zeros(len(words) + 1, np.int64)
                if found.is_valid:
                    starts, n = (found.values.field(i).to_numpy() for i in (0, 1))
                    ends = starts + n + window - 1
                    inside = ends <= len(words)
                    for border, step in ((starts, 1), (ends, -1)):
                        change += step * np.bincount(border[inside], minlength=len(change))
                stays = np.cumsum(change)[:-1] == 0
                counts.append(len(words))
                removed.append(len(words) - int(stays.sum()))
                kept.append(b" ".join(word for word, stay in zip(words, stays.tolist()) if stay) if removed[-1] else b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    repeats = repeated_windows(docs, window)
    rows = docs.select("doc_id", whole_text().cast("binary").alias("text")).join(repeats, "doc_id", "left")
    return rows.mapInArrow(run, f"doc_id {kind}, n_words bigint, n_removed bigint, kept binary").withColumn(
        "kept", F.col("kept").cast("string")
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps once passages of 50 words or more that earlier ones have are gone."""
    return remove_repeated_passages(read_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
