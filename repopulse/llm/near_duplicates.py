"""Group documents whose SimHash fingerprints differ in a few bits.

A fingerprint sums up a document's word shingles in 64 bits. Segment counts embed
it: cut into segments of two bits, it becomes a vector of 32 counts of set bits.
The Manhattan distance of two such vectors never exceeds the number of differing
bits, so fingerprints within ``MAX_BITS`` bits lie within that range of each other.

The range join runs on a grid. The vector is cut into six bands; a distance of at
most three can touch three of them, so some three bands agree exactly. Each
fingerprint is filed under the cell of every choice of three bands, and only
fingerprints in one cell are compared: by all their bits, in the end.

Documents with equal fingerprints are represented by one row throughout. Within a
cell the comparison walks from fingerprint to fingerprint and gives only the links
that hold the cell together, at most one per member. A cell with very many members
is split into blocks, and every pair of blocks is compared by a task of its own.

A null or empty text has fingerprint zero and links like any other. Rows that
repeat a ``doc_id`` keep their own fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from repopulse.llm.texts import read_documents, stored, whole_text
from repopulse.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Bits of the six bands; even, so that each holds whole segments.
BANDS = [10, 10, 10, 10, 12, 12]
# A cell with more fingerprints than this is compared block by block.
BLOCK = 4_096
SHINGLES_AT_ONCE = 100_000


def fingerprint(text: bytes, n: int = SHINGLE_WORDS) -> int:
    """Each bit is 1 if it is set in over half of the hashes of the text's ``n``-word shingles."""
    words = text.lower().split()  # on bytes, both mean ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - n + 1, 1)
    pieces = map(slice, starts[:last].tolist(), ends[min(n, len(words)) - 1 :].tolist())
    hashes = np.fromiter(map(xxh64_intdigest, map(joined.__getitem__, pieces), repeat(HASH_SEED)), np.uint64, last)
    ones = np.zeros(64, np.int64)
    for at in range(0, last, SHINGLES_AT_ONCE):
        part = hashes[at : at + SHINGLES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<i8")[0])


def text_key() -> Column:
    return F.xxhash64(whole_text())


def fingerprints(docs: DataFrame, n: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_key, fingerprint) of every row: a hash of its text, and the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), n) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(found, pa.int64())],
                names=["doc_id", "text_key", "fingerprint"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", text_key().alias("text_key"), whole_text().cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id {kind}, text_key bigint, fingerprint bigint")


def segment_counts(bits: Column) -> Column:
    """The set bits of each two-bit segment, side by side in one number."""
    first = F.lit(0x5555555555555555)
    a, b = bits.bitwiseAND(first), F.shiftrightunsigned(bits, 1).bitwiseAND(first)
    return a.bitwiseXOR(b).bitwiseOR(F.shiftleft(a.bitwiseAND(b), 1))


def grid_cells(prints: DataFrame) -> DataFrame:
    """(cell, fingerprint): each fingerprint under the cell of every choice of three bands."""
    counts = segment_counts(F.col("fingerprint"))
    masks, at = [], 0
    for width in BANDS:
        masks.append(((1 << width) - 1) << at)
        at += width
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    cells = [
        F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(signed(sum(masks[band] for band in bands)))))
        for i, bands in enumerate(combinations(range(len(BANDS)), len(BANDS) - MAX_BITS))
    ]
    return prints.select("fingerprint", F.explode(F.array(*cells)).alias("cell"))


def spanning_links(members: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links within ``MAX_BITS`` bits that connect all members that any such links connect."""
    left = np.unique(members)
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            node = reached.pop()
            near = np.bitwise_count(left ^ node) <= MAX_BITS
            if near.any():
                found, left = left[near], left[~near]
                yield from zip(repeat(int(node)), found.tolist())
                reached.extend(found)


def near_links(prints: DataFrame) -> DataFrame:
    """(a, b): links between different fingerprints within ``MAX_BITS`` bits.

    Not every such pair is listed, but the links connect all that such pairs connect.
    """
    cells = grid_cells(prints)
    sizes = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > BLOCK)
    blocks = F.ceil(F.coalesce("size", F.lit(1)) / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(F.least(own, other).alias("x"), F.greatest(own, other).alias("y"))
    )
    groups = (
        cells.join(stored(sizes, "large-cells"), "cell", "left")
        .select("cell", "fingerprint", F.explode(pairs).alias("blocks"))
        .groupBy("cell", "blocks")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("members")
            values, ends = column.flatten().to_numpy().view(np.uint64), np.cumsum(column.value_lengths().to_numpy())
            links = {link for members in np.split(values, ends[:-1]) for link in spanning_links(members)}
            ends = np.array(sorted(links), np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return groups.mapInArrow(run, "a bigint, b bigint")


def grouped(found: DataFrame, least: Column) -> DataFrame:
    """(fingerprint, least): the smallest value of ``least`` among all documents in reach of a fingerprint."""
    prints = stored(found.groupBy("fingerprint").agg(F.min(least).alias("least")), "distinct-fingerprints")
    roots = connected_components(near_links(prints)).select(F.col("node").alias("fingerprint"), "root")
    rooted = prints.join(roots, "fingerprint", "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("least"))
    return stored(rooted.drop("least").join(groups, "root").select("fingerprint", "least"), "components")


def near_duplicate_groups(docs: DataFrame, n: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id): the component is the smallest ``doc_id`` in reach."""
    found = stored(fingerprints(docs, n).drop("text_key"), "fingerprints")
    groups = grouped(found, F.col("doc_id")).withColumnRenamed("least", "component_id")
    return found.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, n: int = SHINGLE_WORDS) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, that with the smallest ``doc_id``.

    A row without a ``doc_id`` only stays if its whole group has none. Of rows that repeat the
    ``doc_id`` and text of the one that stays, any one does.
    """
    # Structs compare field by field, so rows with an id come first.
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    chosen = grouped(stored(fingerprints(docs, n), "fingerprints"), place).select("least.*").distinct()
    kept = chosen.select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), text_key().alias("text_key"))
    same = F.col("row.doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_key"))
    repeats = Window.partitionBy("row.doc_id", "text_key").orderBy("text_key")
    first = rows.join(kept, same, "left_semi").withColumn("place", F.row_number().over(repeats)).where(F.col("place") == 1)
    return first.select("row.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, and the group of near duplicates that it belongs to."""
    return near_duplicate_groups(read_documents(spark, tables_dir)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
