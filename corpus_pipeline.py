"""Prepare a corpus for training: filter, deduplicate, clean and pack documents.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
stored before the next stage reads it. All but the last return the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm import decontaminate, near_duplicates, packing, secret_scan, toxicity
from repopulse.llm.texts import read_documents, stored
from repopulse.llm.vocabulary import tokenizer_file
from repopulse.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents scored as toxic go. The classifier learns from all documents' labels that are not held out."""
    usable = ~toxicity.held_out(F.col("doc_id"))
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels"), usable)
    return toxicity.remove_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays, the one with the smallest id."""
    return near_duplicates.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat a passage of the benchmark go."""
    return decontaminate.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document stays, with credentials in its text masked and its length set anew."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of every document in training sequences, with their token ids and a checksum of those."""
    return packing.pack(docs, tokenizer_file(packing.TOKENIZER)).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
