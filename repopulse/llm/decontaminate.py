"""Find and remove passages of a benchmark in training documents.

Texts are compared as sequences of words, with A-Z lower-cased and white space
and ASCII punctuation ignored. Every run of ``n`` words of a benchmark item is a
window; an item with fewer words is one window as a whole. The windows are the
small side of a hash join that every document's own windows go through; the
words themselves are compared before a hit counts.

A null or empty text has no words and is never hit. An empty benchmark hits
nothing. Rows that repeat a ``doc_id`` together with its text count once in
:func:`find_contamination`; :func:`remove_contaminated` keeps or drops each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.texts import lower_ascii, read_documents, stored, whole_text
from repopulse.sources.tables import read_table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
# Above this many benchmark windows (about 200 MB) the join is left to Spark.
MAX_BROADCAST_WINDOWS = 1_000_000


def words(text: Column) -> Column:
    return F.regexp_extract_all(lower_ascii(text), F.lit(WORD), F.lit(0))


def benchmark_windows(benchmark: DataFrame, n: int = WINDOW) -> DataFrame:
    """(item_window, items): each distinct window with the items that hold it."""
    return (
        benchmark.select("item_id", words(whole_text()).alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", "words", F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - n + 1, F.lit(1)))).alias("at"))
        .groupBy(F.slice("words", F.col("at"), n).alias("item_window"))
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW) -> DataFrame:
    """(doc_id, text_key, n_words, spans, items) for every document.

    ``spans`` are the hit runs of words as (start, end), counted from 0 with
    ``end`` exclusive, ordered and apart from each other; ``items`` are the ids of
    the benchmark items hit, as sorted strings.
    """
    windows = stored(benchmark_windows(benchmark, n), "benchmark-windows")
    # One row: how many windows there are, and which lengths (at most n of them).
    size = windows.agg(F.count(F.lit(1)).alias("n"), F.collect_set(F.size("item_window")).alias("lengths")).first()
    known = windows.withColumn("item_hash", F.xxhash64("item_window"))
    if size["n"] <= MAX_BROADCAST_WINDOWS:
        known = F.broadcast(known)

    at = F.col("at")
    window = lambda length: F.when(at + length <= F.size("words"), F.slice("words", at + 1, length))
    # Position -1 stands for the document itself, so that one without hits keeps its row.
    positions = (
        docs.select("doc_id", F.xxhash64(whole_text()).alias("text_key"), words(whole_text()).alias("words"))
        .select("doc_id", "text_key", "words", F.explode(F.sequence(F.lit(-1), F.size("words") - 1)).alias("at"))
        .select("doc_id", "text_key", "at", F.size("words").alias("n_words"), F.explode(
            F.array(*[F.when(at >= 0, window(length)) for length in sorted(size["lengths"]) or [n]])
        ).alias("window"))
    )
    hits = positions.join(
        known, (F.xxhash64("window") == F.col("item_hash")) & (F.col("window") == F.col("item_window")), "left"
    ).where((at < 0) | F.col("items").isNotNull())
    hit = F.when(at >= 0, F.struct(at.alias("start"), (at + F.size("window")).alias("end")))
    return (
        hits.groupBy("doc_id", "text_key")
        .agg(
            F.max("n_words").alias("n_words"),
            F.array_sort(F.collect_set(hit)).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        .select("doc_id", "text_key", "n_words", _merged(F.col("hits")).alias("spans"), "items")
    )


def _merged(hits: Column) -> Column:
    """Ordered (start, end) spans with touching and overlapping ones joined."""

    def add(done: Column, hit: Column) -> Column:
        longer = F.struct(done["last"]["start"].alias("start"), F.greatest(done["last"]["end"], hit["end"]).alias("end"))
        joins = hit["start"] <= done["last"]["end"]
        return F.struct(
            F.when(joins, done["spans"]).otherwise(F.concat(done["spans"], F.array(done["last"]))).alias("spans"),
            F.when(joins, longer).otherwise(hit).alias("last"),
        )

    none = F.array().cast("array<struct<start:int,end:int>>")
    start = F.struct(none.alias("spans"), F.get(hits, F.lit(0)).alias("last"))
    return F.when(F.size(hits) == 0, none).otherwise(
        F.aggregate(hits, start, add, lambda done: F.concat(done["spans"], F.array(done["last"])))
    )


def hit_words(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0), lambda total, span: total + span["end"] - span["start"]).cast("long")


def _keyed(docs: DataFrame, found: DataFrame) -> DataFrame:
    """(row, spans): each row of ``docs`` as a struct, with its hit spans or null."""
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), F.xxhash64(whole_text()).alias("key")
    )
    same = rows["id"].eqNullSafe(found["doc_id"]) & (rows["key"] == found["text_key"])
    return rows.join(found, same, "left").select("row", "spans")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that share no window with the benchmark."""
    found = find_contamination(docs, benchmark, n).where(F.size("spans") > 0).select("doc_id", "text_key", "spans")
    return _keyed(docs, found).where(F.col("spans").isNull()).select("row.*")


def remove_passages(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW) -> DataFrame:
    """``docs`` with the hit words, and what stands between them, cut out of ``text``."""
    found = find_contamination(docs, benchmark, n).where(F.size("spans") > 0).select("doc_id", "text_key", "spans")
    text = F.col("row.text")
    # Each unit is a word with what stands before it; the last one is what follows the last word.
    units = F.transform(
        F.arrays_zip(F.split(text, WORD, -1).alias("gap"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("word")),
        lambda unit: F.concat(unit["gap"], F.coalesce(unit["word"], F.lit(""))),
    )

    def keep(done: Column, span: Column) -> Column:
        part = F.array_join(F.slice(F.col("units"), done["at"] + 1, span["start"] - done["at"]), "")
        return F.struct(span["end"].alias("at"), F.concat(done["out"], part).alias("out"))

    rest = lambda done: F.concat(
        done["out"], F.array_join(F.slice(F.col("units"), done["at"] + 1, F.size("units")), "")
    )
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    cleaned = F.when(F.col("spans").isNull(), text).otherwise(F.aggregate("spans", start, keep, rest))
    return (
        _keyed(docs, found)
        .withColumn("units", F.when(F.col("spans").isNotNull(), units))
        .select(*[cleaned.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which ones."""
    found = find_contamination(read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    n_hit = hit_words(F.col("spans"))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
