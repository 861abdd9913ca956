"""Quality rules for documents, with lines that a host repeats across its pages.

Each text is measured by itself first: few words, or many words inside repeated
five-word windows, fail it. Then lines are compared across documents: normalised
lines are hashed, and for each host the distinct documents that hold a line are
counted. A line in more than ``MAX_DOCUMENTS`` of them is boilerplate and removed; a
document that keeps less than ``LEAST_LEFT`` of its words without such lines is
rejected.

Copies of one text on a host count as one document there, so that a text is not
taken for boilerplate because it was copied. A null host is a host of its own. A
null or empty text has no words and fails the rules. Every input row gives one
result row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from repopulse.llm.texts import read_documents, stored, whole_text

LEAST_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
# Authors repeat a line of their own, such as a motto, in a few texts. One that more different
# texts have comes from the host's templates, no matter how many pages the host has without it.
MAX_DOCUMENTS = 10
LEAST_LEFT = 0.3
SYMBOLS = b"#*$%&|<>"
DIGITS = re.compile(rb"[0-9]+")


def repeated_words(words: list[bytes], n: int = WINDOW) -> int:
    """Words inside ``n``-word windows that occur at least twice in ``words``."""
    if len(words) <= n:
        return 0
    numbers = dict(zip(words, range(len(words))))
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    # Number the distinct windows of one more word at a time, so that equal numbers mean equal words.
    windows = ids
    for length in range(1, n):
        pairs = windows[: len(ids) - length] * len(words) + ids[length:]
        _, windows, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[windows] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + n, -1)
    return int((np.cumsum(change) > 0).sum())


def text_measures(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in them, symbols, repeated lines, and words in repeated windows."""
    words = text.split()
    characters = len(text.decode()) - (len(text) - sum(map(len, words)))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(words), characters, symbols, len(lines) - len(set(lines)), repeated_words(words)


def line_key(words: list[bytes]) -> int:
    """Hash of a line, given as its lower-case words, numbers aside."""
    return xxh64_intdigest(DIGITS.sub(b"0", b" ".join(words)))


def line_words(text: bytes) -> dict[int, int]:
    """Hash of each normalised line (case, spacing and numbers aside) with the words it takes up."""
    counts: dict[int, int] = {}
    for line in text.lower().split(b"\n"):
        if words := line.split():
            key = line_key(words)
            counts[key] = counts.get(key, 0) + len(words)
    return counts


def without_lines(text: str, removed: list[int]) -> str:
    """The text without the lines whose hashes, as signed numbers, are in ``removed``."""
    keys = {key % (1 << 64) for key in removed}
    lines = text.encode().split(b"\n")
    return b"\n".join(line for line in lines if not (words := line.lower().split()) or line_key(words) not in keys).decode()


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measured(docs: DataFrame, host: str, with_text: bool = False) -> DataFrame:
    """(doc_id, host, text_key, the measures, lines) of every row, and its text if wanted."""
    passed = ["doc_id", "host", "text_key", *["text"] * with_text]
    kinds = {name: docs.schema[name].dataType.simpleString() for name in ("doc_id", host)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            columns = list(zip(*map(text_measures, texts))) or [()] * len(MEASURES)
            lines = [line_words(text) for text in texts]
            ends = pa.array(np.cumsum([0, *map(len, lines)]), pa.int32())
            hashes = np.fromiter((key for found in lines for key in found), np.uint64).view(np.int64)
            counts = pa.array([count for found in lines for count in found.values()], pa.int32())
            entries = pa.StructArray.from_arrays([pa.array(hashes), counts], names=["line", "words"])
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(name) for name in passed),
                    *(pa.array(values, pa.int64()) for values in columns),
                    pa.ListArray.from_arrays(ends, entries),
                ],
                names=[*passed, *MEASURES, "lines"],
            )

    schema = (
        f"doc_id {kinds['doc_id']}, host {kinds[host]}, text_key bigint, "
        + "text binary, " * with_text
        + "".join(f"{name} bigint, " for name in MEASURES)
        + "lines array<struct<line: bigint, words: int>>"
    )
    text = whole_text()
    rows = docs.select("doc_id", F.col(host).alias("host"), F.xxhash64(text).alias("text_key"), text.cast("binary").alias("text"))
    return rows.mapInArrow(run, schema)


def boilerplate_lines(rows: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """(host, line) of lines in too many distinct documents of their host."""
    distinct = rows.groupBy("host", "text_key").agg(F.first("lines").alias("lines"))
    held = distinct.select("host", F.explode("lines.line").alias("line")).groupBy("host", "line").agg(
        F.count(F.lit(1)).alias("documents")
    )
    return held.where(F.col("documents") > max_documents).select("host", "line")


def cleaned_text(text: Column, removed: Column) -> Column:
    """``text`` without the lines whose hashes are in the array ``removed``."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array, removed: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), removed.to_pylist())
        return pa.array([without_lines(text, lines) if text and lines else text for text, lines in pairs], pa.string())

    return clean(text, removed)


def apply_quality_rules(docs: DataFrame, host: str = "source", with_text: bool = True) -> DataFrame:
    """(doc_id, the measures, base_failed, words_left, kept, text) of every row.

    ``text`` is that of kept documents without boilerplate lines, and null for others.
    It costs a copy of the texts on disk; ``with_text=False`` leaves it out.
    """
    rows = stored(measured(docs, host, with_text).withColumn("row", F.monotonically_increasing_id()), "measured")
    removed = stored(boilerplate_lines(rows), "boilerplate").withColumnsRenamed({"host": "of", "line": "boilerplate"})
    lines = rows.select("row", "host", F.inline("lines"))
    lost = (
        lines.join(removed, lines["host"].eqNullSafe(removed["of"]) & (lines["line"] == removed["boilerplate"]))
        .groupBy("row")
        .agg(F.sum("words").alias("words_lost"), F.collect_list("line").alias("lines_lost"))
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("words_lost", F.lit(0))
    kept = ~failed & (left >= LEAST_LEFT * F.col("n_words"))
    text = [cleaned_text(F.when(kept, F.col("text").cast("string")), F.col("lines_lost")).alias("text")] if with_text else []
    return rows.join(lost, "row", "left").select(
        "doc_id",
        *MEASURES,
        failed.alias("base_failed"),
        left.alias("words_left"),
        kept.alias("kept"),
        *text,
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures of every document and whether it passes, with ``source`` as its host."""
    return apply_quality_rules(read_documents(spark, tables_dir), with_text=False)
