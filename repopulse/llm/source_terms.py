"""Compare the vocabulary of sources that write in the same language.

For every source of a language: how far its use of words lies from that of each other
source, and which words it uses far more than the language as a whole.

Words are the last thing to travel. Every map task counts its own documents and stores
the counts with the words beside them. What is shuffled after that are 64-bit digests
of the words; the stored words themselves are read for two purposes only. The smallest
and the largest word behind each digest that is frequent enough show whether different
words share it, and such a digest is split by its words. And the few words that are
reported get their text back at the end.

A language keeps the words that at least ``LEAST_DOCUMENTS`` of its documents hold. Their
frequencies are whole numbers of billionths, two occurrences added to each word, and all
arithmetic is exact. Comparing all pairs of a language's sources is the result asked for;
it is summed over blocks of words, each in a task of its own, and no pair is emitted per word.

A null text, language or source counts as an empty one; rows are counted as they come,
repeated ones too. A source without any kept word still has its place in every comparison.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.llm.texts import read_documents, stored, whole_text

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
# Distinct words of one task before it hands on its counts (some 100 MB).
COUNTED_TERMS = 500_000
# Words of one comparison block, which takes 8 bytes for each of them and each source.
BLOCK_TERMS = 4_096
DIGEST_BITS = 64

# Bytes of UTF-8 that words consist of: letters A-Z, lower-cased, a-z, and all that is not ASCII.
WORD_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if 97 <= byte <= 122 or byte >= 128 else 32 for byte in range(256)
)
COUNTS = "lang string, source string, term string, occurrences bigint, documents bigint"


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, occurrences, documents) as every task finds them, to be summed up.

    ``documents`` counts those of the whole language, in one of the term's rows; in its rows of
    other sources it is 0. Each language and source also has a row with a null ``term``, so that
    those without words are known.
    """

    def rows(counts: dict[tuple[str, str], Counter], documents: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for (lang, source), occurrences in counts.items():
            terms = pa.array([None, *occurrences], pa.binary()).cast(pa.string())
            holders = documents[lang]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.repeat(lang, len(terms)),
                    pa.repeat(source, len(terms)),
                    terms,
                    pa.array([0, *occurrences.values()], pa.int64()),
                    pa.array([0, *(holders.pop(term, 0) for term in occurrences)], pa.int64()),
                ],
                names=["lang", "source", "term", "occurrences", "documents"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
        documents: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(*(batch.column(name) for name in ("lang", "source", "text"))):
                lang, words = lang.as_py(), text.as_py().translate(WORD_BYTES).split()
                counts[lang, source.as_py()].update(words)
                documents[lang].update(set(words))
            if sum(map(len, counts.values())) > COUNTED_TERMS:
                yield from rows(counts, documents)
                counts.clear()
                documents.clear()
        yield from rows(counts, documents)

    named = docs.select(
        whole_text("lang").alias("lang"), whole_text("source").alias("source"), whole_text().cast("binary").alias("text")
    )
    return named.mapInArrow(run, COUNTS)


def billionths(part: Column, whole: Column) -> Column:
    """1 + floor(10**9 * part / whole) for part <= whole, three digits at a time, so that no step overflows."""
    result, rest = F.lit(1).cast("long"), part
    for weight in (1_000_000, 1_000, 1):
        digits = F.call_function("div", rest * 1_000, whole)
        result, rest = result + digits * weight, rest * 1_000 - digits * whole
    return result


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def with_digests(counts: DataFrame, digest_bits: int) -> DataFrame:
    return counts.where(F.col("term").isNotNull()).withColumn(
        "digest", F.shiftright(F.xxhash64("term"), 64 - digest_bits)
    )


def frequent_terms(terms: DataFrame, least_documents: int) -> tuple[DataFrame, DataFrame]:
    """The terms that enough documents of a language hold, in two frames.

    The first has the digests of a single term as (lang, digest, term). Where different terms
    share a digest, the second has each frequent one of them in the same way.
    """
    once = terms.where(F.col("documents") > 0)
    enough = F.sum("documents") >= least_documents
    frequent = once.groupBy("lang", "digest").agg(enough.alias("enough")).where("enough").select("lang", "digest")
    ends = (
        once.join(stored(frequent, "frequent-digests"), ["lang", "digest"])
        .groupBy("lang", "digest")
        .agg(F.min("term").alias("low"), F.max("term").alias("high"))
    )
    ends = stored(ends, "digest-ends")
    split = (
        once.join(ends.where("low < high").select("lang", "digest"), ["lang", "digest"])
        .groupBy("lang", "digest", "term")
        .agg(enough.alias("enough"))
        .where("enough")
        .select("lang", "digest", "term")
    )
    return ends.where("low = high").select("lang", "digest", F.col("low").alias("term")), stored(split, "split-terms")


def source_profiles(terms: DataFrame, single: DataFrame, split: DataFrame) -> DataFrame:
    """(lang, source, digest, split, count, lang_count) of each frequent term in each source that has it.

    ``split`` is the term where a digest has several, and null elsewhere.
    """
    count = F.sum("occurrences").alias("count")
    of_single = terms.groupBy("lang", "source", "digest").agg(count).join(single.drop("term"), ["lang", "digest"])
    of_split = terms.join(split, ["lang", "digest", "term"]).groupBy("lang", "source", "digest", F.col("term").alias("split")).agg(count)
    found = of_single.withColumn("split", F.lit(None).cast("string")).unionByName(of_split)
    return found.withColumn("lang_count", F.sum("count").over(Window.partitionBy("lang", "digest", "split")))


def source_totals(counts: DataFrame, profiles: DataFrame, kept: DataFrame) -> DataFrame:
    """(lang, source, total, terms, lang_total) of every source, with zeros where nothing is kept."""
    totals = profiles.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    terms = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    every = counts.where(F.col("term").isNull()).select("lang", "source").distinct()
    found = every.join(totals, ["lang", "source"], "left").join(terms, "lang", "left").na.fill(0)
    return found.withColumn("lang_total", F.sum("total").over(Window.partitionBy("lang")))


def frequency(count: Column, total: Column) -> Column:
    """A term's billionths in a source or language, two occurrences added to each of its ``terms``."""
    return billionths(count + 2, total + 2 * F.col("terms"))


def pair_divergences(profiles: DataFrame, sources: DataFrame, block_terms: int) -> DataFrame:
    """(lang, source, item, value): the divergence of each source from each other one of its language."""
    blocks = F.greatest(F.ceil(F.first("terms") / block_terms), F.lit(1)).cast("int").alias("blocks")
    langs = sources.groupBy("lang").agg(blocks)
    term = F.xxhash64("digest", "split")
    cells = (
        profiles.join(sources, ["lang", "source"])
        .join(langs, "lang")
        .select("lang", F.pmod(term, "blocks").cast("int").alias("block"), "source", "digest", "split",
                frequency(F.col("count"), F.col("total")).alias("p"))
    )
    absent = F.when(F.col("terms") > 0, frequency(F.lit(0), F.col("total"))).otherwise(0)
    rows = sources.join(langs, "lang").select(
        "lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", absent.alias("p")
    )

    def compare(cells: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        numbers = cells.groupby(["digest", "split"], dropna=False).ngroup().to_numpy()
        names = pd.Index(rows["source"])
        table = np.repeat(rows["p"].to_numpy()[:, None], numbers.max(initial=-1) + 1, axis=1)
        table[names.get_indexer(cells["source"]), numbers] = cells["p"]
        values = np.concatenate([((table - p) ** 2 // (table + p)).sum(axis=1) for p in table])
        pairs = pd.DataFrame({"source": np.repeat(names, len(names)), "item": np.tile(names, len(names)), "value": values})
        return pairs[pairs["source"] != pairs["item"]].assign(lang=rows["lang"].iloc[0])[["lang", "source", "item", "value"]]

    parts = cells.groupBy("lang", "block").cogroup(rows.groupBy("lang", "block"))
    found = parts.applyInPandas(compare, "lang string, source string, item string, value bigint")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def typical_terms(profiles: DataFrame, sources: DataFrame, single: DataFrame, top: int) -> DataFrame:
    """(lang, source, item, value): the terms a source uses more than its language does, by divergence.

    At least ``top`` for each source that has them, and all that tie with the last.
    """
    p, q = frequency(F.col("count"), F.col("total")), frequency(F.col("lang_count"), F.col("lang_total"))
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc())
    chosen = (
        profiles.join(sources, ["lang", "source"])
        .select("lang", "source", "digest", "split", p.alias("p"), q.alias("q"))
        .where("p > q")
        .select("lang", "source", "digest", "split", divergence(F.col("p"), F.col("q")).alias("value"))
        .withColumn("rank", F.rank().over(order))
        .where(F.col("rank") <= top)
    )
    return chosen.join(single, ["lang", "digest"], "left").select(
        "lang", "source", F.coalesce("split", "term").alias("item"), "value"
    )


def audit_sources(
    docs: DataFrame,
    least_documents: int = LEAST_DOCUMENTS,
    top: int = TOP_TERMS,
    digest_bits: int = DIGEST_BITS,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` ranks the other sources of the language by divergence, part ``term`` the
    ``top`` terms that set the source apart from the language; ties go by item.
    """
    counts = stored(term_counts(docs), "term-counts")
    terms = with_digests(counts, digest_bits)
    single, split = frequent_terms(terms, least_documents)
    profiles = stored(source_profiles(terms, single, split), "source-profiles")
    sources = stored(source_totals(counts, profiles, single.union(split)), "source-totals")
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    pairs = pair_divergences(profiles, sources, block_terms).withColumn("rank", F.row_number().over(order))
    typical = typical_terms(profiles, sources, single, top).withColumn("rank", F.row_number().over(order))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        pairs.withColumn("part", F.lit("pair"))
        .select(columns)
        .union(typical.where(F.col("rank") <= top).withColumn("part", F.lit("term")).select(columns))
    )


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and in which."""
    return audit_sources(read_documents(spark, tables_dir))
