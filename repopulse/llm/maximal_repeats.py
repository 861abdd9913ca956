"""Remove strings that occur earlier in the corpus, found with suffix arrays.

Suffixes are dealt out by anchors: winnowing gives each window of ``LEAST`` bytes an
anchor inside it, and equal windows have equal anchors. Only anchors that occur at
least twice matter. Each occurrence stands for the text around it, as far as windows
with that anchor reach, at most ``2 * LEAST`` bytes. Where that text as a whole equals
an earlier one, by its hash, it is settled, within a document before any shuffle. Only
the first of equals goes on, and only if its anchor has other texts as well.

An anchor's distinct texts form one enhanced suffix array: their suffixes in order,
with the length of the common prefix of neighbours. A scan with a stack walks the
tree of common-prefix intervals. An interval whose occurrences differ in the byte
before them cannot grow to the left: it is a maximal repeat, given with all its
occurrences. All but the earliest lose the string.

An anchor may have more texts than one array should hold (``CROWD``), as in a passage that
many documents quote. It is then split by longer seeds: each of its texts falls into a few
shorter ones around anchors of ``LONG_SEEDS`` bytes. Inside the passage those are equal and go
on as one; only near its edges do they differ, and a text that shares no anchor with another
is done. Where a long anchor is still crowded, its texts are split by the next longer seed, at
last by whole windows, so that no task ever gets all texts of an anchor.

Documents are cut up once. Most anchors occur once and are dropped in ``SLICES`` turns, by
remainder of their hash, so that disks and tasks hold only one turn's rows while looking for them.

Positions are bytes of UTF-8; matches never cross documents. A null or empty text has
no bytes. A document without a ``doc_id`` loses nothing and takes nothing from others.
Rows that repeat a ``doc_id`` with the same text are one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from functools import reduce
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from repopulse.llm.rolling import anchored_runs
from repopulse.llm.texts import read_documents, stored, stored_meanwhile, whole_text

LEAST = 100
SEED = 16
LONG_SEEDS = (64, 88)
CROWD = 200
SLICES = 2
TEXTS_PER_BATCH = 1_000
ROWS_PER_BATCH = 10_000


def seed_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each run of ``SEED`` bytes, by start, mixed from its two halves."""
    count = len(text) - SEED + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    halves = np.ndarray(count + 8, "<u8", text, strides=(1,))
    hashes = halves[:count] * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(32)
    hashes += halves[8:]
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(32))


def long_seed_hashes(text: bytes, seed: int) -> np.ndarray:
    """A 64-bit hash of each run of ``seed`` bytes, by start, from those of its parts."""
    parts = seed_hashes(text)
    count = max(0, len(text) - seed + 1)
    hashes = parts[:count].copy()
    for at in [*range(SEED, seed - SEED, SEED), seed - SEED]:
        hashes ^= hashes >> np.uint64(31)
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += parts[at : at + count]
    return hashes * np.uint64(0xBF58476D1CE4E5B9)


def runs_of(text: bytes, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor occurrence: anchor hash, first window, end of the last window."""
    anchors, first, last = anchored_runs(seed_hashes(text), least, SEED)
    return anchors.view(np.int64), first, last + least


def finer_parts(part: bytes, start: int, least: int, seed: int) -> Iterator[tuple[int, int, int, bytes]]:
    """Anchor hash, start, end and text of what lies around the anchors of ``seed`` bytes in a text that begins at ``start``."""
    for anchor, first, last in zip(*(found.tolist() for found in anchored_runs(long_seed_hashes(part, seed), least, seed))):
        yield anchor - (1 << 63), start + first, start + last + least, part[first : last + least]


def _documents(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", whole_text().cast("binary").alias("text"))


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans in order of their starts and ends, with those that overlap or touch made one."""
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.append(opens[1:], True)[: len(ends)]]


def distinct_parts(text: bytes, least: int) -> tuple[np.ndarray, ...]:
    """Anchor, hash, start and end of each part of a text, and whether the row is settled.

    Where a text repeats a part, only the first counts. The others are settled, merged
    into spans without anchor or hash.
    """
    anchors, starts, ends = runs_of(text, least)
    parts = np.array([xxh3_64_intdigest(text[a:b]) for a, b in zip(starts.tolist(), ends.tolist())], np.uint64).view(np.int64)
    first = np.zeros(len(parts), bool)
    first[np.unique(parts, return_index=True)[1]] = True
    more_starts, more_ends = merged(starts[~first], ends[~first])
    blank = np.zeros(len(more_starts), np.int64)
    return (
        np.append(anchors[first], blank),
        np.append(parts[first], blank),
        np.append(starts[first], more_starts),
        np.append(ends[first], more_ends),
        np.repeat([False, True], [np.count_nonzero(first), len(blank)]),
    )


def anchored_parts(docs: DataFrame, least: int) -> DataFrame:
    """(anchor, part, doc_id, start, end) of ``distinct_parts``; settled rows have a null anchor and part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, TEXTS_PER_BATCH) for at in range(0, whole.num_rows, TEXTS_PER_BATCH)):
                found = [distinct_parts(text.as_py(), least) for text in batch.column("text")]
                anchors, parts, starts, ends, settled = map(np.concatenate, zip(*found))
                rows = np.repeat(np.arange(len(found)), [len(columns[0]) for columns in found])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchors, mask=settled),
                        pa.array(parts, mask=settled),
                        batch.column("doc_id").take(pa.array(rows)),
                        pa.array(starts, pa.int32()),
                        pa.array(ends, pa.int32()),
                    ],
                    names=["anchor", "part", "doc_id", "start", "end"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    named = _documents(docs.where(F.col("doc_id").isNotNull()))
    return named.mapInArrow(run, f"anchor bigint, part bigint, doc_id {kind}, start int, end int")


def of_repeated_anchors(parts: DataFrame) -> DataFrame:
    """The ``parts`` whose anchor occurs at least twice."""
    parts = parts.where(F.col("anchor").isNotNull())
    anchors = parts.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("anchor")
    return parts.join(anchors, "anchor")


def first_places(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The earliest of the rows with equal ``keys``, as ``first``, and their number ``n``."""
    return rows.groupBy(keys).agg(F.min(F.struct("doc_id", "start", "end")).alias("first"), F.count(F.lit(1)).alias("n"))


def later_copies(rows: DataFrame, first: DataFrame, keys: list[str]) -> DataFrame:
    """(doc_id, start, end) of the rows that equal an earlier one in ``keys``."""
    copies = rows.join(first.where(F.col("n") > 1).select(*keys, "first"), keys)
    return copies.where(F.struct("doc_id", "start", "end") > F.col("first")).select("doc_id", "start", "end")


def wanted_texts(batch: pa.RecordBatch, least: int) -> Iterator[pa.RecordBatch]:
    """The texts that ``differing_texts`` cuts out of some documents, many to a batch."""

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        documents, anchors, starts, ends, texts, finer = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(anchors, pa.int64()),
                batch.column("doc_id").take(pa.array(documents)),
                pa.array(starts, pa.int32()),
                pa.array(ends, pa.int32()),
                pa.array(texts, pa.binary()),
                pa.array(finer),
            ],
            names=["anchor", "doc_id", "start", "end", "text", "finer"],
        )

    rows: list[tuple] = []
    for document, (text, wanted) in enumerate(zip(batch.column("text"), batch.column("wanted"))):
        whole = text.as_py()
        for anchor, start, end, crowded in zip(*(column.to_pylist() for column in wanted.values.flatten())):
            if crowded:
                rows += [(document, *part, True) for part in finer_parts(whole[start:end], start, least, LONG_SEEDS[0])]
            else:
                rows.append((document, anchor, start, end, whole[start:end], False))
        if len(rows) >= ROWS_PER_BATCH:
            yield batch_of(rows)
            rows = []
    if rows:
        yield batch_of(rows)


def differing_texts(docs: DataFrame, first: DataFrame, least: int, crowd: int) -> DataFrame:
    """(anchor, doc_id, start, end, text, finer): the first occurrence of each text of the anchors whose texts differ.

    Those of an anchor with more than ``crowd`` texts come as their ``finer_parts``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from wanted_texts(batch, least)

    part = F.struct("anchor", "first.start", "first.end", (F.col("n_texts") > crowd).alias("crowded"))
    wanted = first.select("anchor", "first").join(text_counts(first), "anchor").groupBy("first.doc_id").agg(F.collect_list(part).alias("wanted"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = _documents(docs).join(wanted, "doc_id")
    return rows.mapInArrow(run, f"anchor bigint, doc_id {kind}, start int, end int, text binary, finer boolean")


def text_counts(first: DataFrame) -> DataFrame:
    """(anchor, n_texts) of the anchors with several texts."""
    return first.groupBy("anchor").agg(F.count(F.lit(1)).alias("n_texts")).where(F.col("n_texts") > 1)


def split_texts(texts: DataFrame, least: int, seed: int) -> DataFrame:
    """(anchor, doc_id, start, end, text): the ``finer_parts`` of ``texts``; with a seed of ``least`` bytes, all windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [*finer_parts(text.as_py(), start.as_py(), least, seed)] for start, text in zip(batch.column("start"), batch.column("text"))
            ]
            if found:
                rows = np.repeat(np.arange(len(found)), [len(parts) for parts in found])
                anchors, starts, ends, parts = zip(*chain.from_iterable(found))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchors, pa.int64()),
                        batch.column("doc_id").take(pa.array(rows)),
                        pa.array(starts, pa.int32()),
                        pa.array(ends, pa.int32()),
                        pa.array(parts, pa.binary()),
                    ],
                    names=["anchor", "doc_id", "start", "end", "text"],
                )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "start", "text").mapInArrow(run, f"anchor bigint, doc_id {kind}, start int, end int, text binary")


def common_prefix(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle] == b[:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def repeat_groups(texts: list[bytes], least: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Maximal repeats of at least ``least`` bytes: length, and all occurrences as (text, offset)."""
    suffixes = sorted((text[at:], i, at) for i, text in enumerate(texts) for at in range(len(text) - least + 1))
    open_intervals: list[tuple[int, int]] = []  # common length, first suffix
    for right in range(1, len(suffixes) + 1):
        shared = 0
        if right < len(suffixes):
            before, after = suffixes[right - 1][0], suffixes[right][0]
            shared = common_prefix(before, after) if before[:least] == after[:least] else 0
        left = right - 1
        while open_intervals and open_intervals[-1][0] > shared:
            length, left = open_intervals.pop()
            # A text's first byte has an unknown one before it, which counts as different.
            if len({texts[i][at - 1] if at else -1 - i for _, i, at in suffixes[left:right]}) > 1:
                yield length, [(i, at) for _, i, at in suffixes[left:right]]
        if shared and (not open_intervals or open_intervals[-1][0] < shared):
            open_intervals.append((shared, left))


def sharing_texts(texts: list[bytes], least: int) -> list[bytes]:
    """The texts, of at most ``2 * least`` bytes, that may share a string of ``least`` bytes with another.

    All strings of that length that start in the same half of the possible places have a long piece
    in common, so another text must have the piece of one half too.
    """
    joined = b"\xff".join(texts)  # a byte that UTF-8 never has

    def shared(text: bytes) -> bool:
        last = len(text) - least
        half = last // 2
        return joined.count(text[half:least]) > 1 or joined.count(text[last : half + least]) > 1

    return [text for text in texts if shared(text)]


def later_occurrences(texts: DataFrame, least: int) -> DataFrame:
    """(doc_id, start, end): strings in an anchor's texts that occur earlier as well."""
    kind = texts.schema["doc_id"].dataType.simpleString()

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, group in groupby(rows_of(batches), key=lambda row: row[0]):
            places = {text: (doc_id, start) for _, doc_id, start, text in group}
            texts = sharing_texts(list(places), least)
            firsts = [places[text] for text in texts]
            for length, occurrences in repeat_groups(texts, least):
                at = {(firsts[i][0], firsts[i][1] + offset) for i, offset in occurrences}
                at.remove(min(at))
                yield from ((doc_id, start, start + length) for doc_id, start in at)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for row in found(batches):
            rows.append(row)
            if len(rows) == ROWS_PER_BATCH:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        doc_ids, starts, ends = zip(*rows)
        columns = [pa.array(doc_ids), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "end"])

    ordered = texts.select("anchor", "doc_id", "start", "text").repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(run, f"doc_id {kind}, start int, end int")


def repeated_spans(docs: DataFrame, least: int, crowd: int) -> DataFrame:
    """(doc_id, spans): strings that occur earlier, as start and end; together they cover all such bytes."""
    with ExitStack() as tables:
        with stored_meanwhile(anchored_parts(docs, least), "anchored-parts") as every:
            settled = every.where(F.col("anchor").isNull()).select("doc_id", "start", "end")
            settled = tables.enter_context(stored_meanwhile(settled, "settled-parts"))
            turns = [every.where(F.pmod("anchor", F.lit(SLICES)) == turn) for turn in range(SLICES)]
            turns = [tables.enter_context(stored_meanwhile(of_repeated_anchors(turn), "repeated-parts")) for turn in turns]
        parts = reduce(DataFrame.union, turns)
        first = tables.enter_context(stored_meanwhile(first_places(parts, ["anchor", "part"]), "first-parts"))
        texts = tables.enter_context(stored_meanwhile(differing_texts(docs, first, least, crowd), "differing-texts"))
        found = [settled, later_copies(parts, first, ["anchor", "part"])]
        arrays = [texts.where(~F.col("finer")).select("anchor", "doc_id", "start", "text")]
        finer = texts.where("finer")
        for seed in (*LONG_SEEDS[1:], least):
            first = tables.enter_context(stored_meanwhile(first_places(finer, ["anchor", "text"]), "finer-texts"))
            found.append(later_copies(finer, first, ["anchor", "text"]))
            several = first.join(text_counts(first), "anchor").select("anchor", "first.*", "text", "n_texts")
            arrays.append(several.where(F.col("n_texts") <= crowd).select("anchor", "doc_id", "start", "text"))
            crowded = several.where(F.col("n_texts") > crowd)
            finer = tables.enter_context(stored_meanwhile(split_texts(crowded, least, seed), "split-texts"))
        # The last parts are single windows, each with an anchor of its own.
        found.append(later_copies(finer, first_places(finer, ["anchor", "text"]), ["anchor", "text"]))
        found.append(later_occurrences(reduce(DataFrame.union, arrays), least))
        spans = F.collect_set(F.struct("start", "end")).alias("spans")
        return stored(reduce(DataFrame.union, found).groupBy("doc_id").agg(spans), "repeated-spans")


def remove_repeated_strings(docs: DataFrame, least: int = LEAST, crowd: int = CROWD) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every row; ``kept`` are the bytes that stay."""
    spans = repeated_spans(docs, least, crowd)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                whole = np.frombuffer(text.as_py(), np.uint8)
                change = np.zeros(len(whole) + 1, np.int64)
                if spans.is_valid:
                    starts, ends = (spans.values.field(i).to_numpy() for i in (0, 1))
                    change += np.bincount(starts, minlength=len(change)) - np.bincount(ends, minlength=len(change))
                gone = np.cumsum(change)[:-1] > 0
                runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append((len(whole), int(gone.sum()), runs, whole[~gone].tobytes()))
            columns = zip(*rows) if rows else [()] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(values, kind) for values, kind in zip(columns, kinds))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = _documents(docs).join(spans, "doc_id", "left")
    return rows.mapInArrow(run, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps once strings of 100 bytes or more that occur earlier are gone."""
    return remove_repeated_strings(read_documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
