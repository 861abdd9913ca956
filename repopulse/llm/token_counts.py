"""Count each document's tokens without a shuffle.

Texts are looked up word by word in two tiers. The first is a small table, sent
to every worker once, with the token count of each frequent pre-token: those
that byte-pair training met often enough to give them an entry of their own, so
that the table never outgrows the vocabulary. The second is a cache in each
worker for whole words, filled by encoding what the table lacks. Both only save
work: counts always equal those of the tokenizer itself.

A null or empty text has no tokens. Every input row gives one result row.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.texts import read_documents, whole_text
from repopulse.llm.vocabulary import Vocabulary, load, tokenizer_file

TOKENIZER = "byte_bpe_50k.json"
# Words kept by a worker before it starts afresh (about 60 MB).
CACHED_WORDS = 400_000
# The count of a word that cannot be split off at a single space.
UNSPLIT = -(1 << 60)


def frequent_lengths(vocabulary: Vocabulary) -> dict[str, int]:
    """Token counts of the vocabulary's own entries, in the spelling of pre-tokens."""
    special = set(vocabulary.special)
    return {
        piece: len(vocabulary.model.tokenize(piece)) for piece in vocabulary.tokenizer.get_vocab() if piece not in special
    }


class WordCounts(dict):
    """Token counts of words as they stand after a single space."""

    def __init__(self, vocabulary: Vocabulary, frequent: dict[str, int]):
        self.vocabulary, self.frequent = vocabulary, frequent

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        # White space beside the space belongs to one run with it and is split by other rules.
        at_edge = not word or word[0].isspace() or word[-1].isspace()
        count = self[word] = UNSPLIT if at_edge else self.exact(" " + word)
        return count

    def exact(self, text: str) -> int:
        if self.vocabulary.has_special(text):
            return len(self.vocabulary.ids(text))
        known, encode = self.frequent, self.vocabulary.model.tokenize
        return sum(known.get(piece) or len(encode(piece)) for piece in self.vocabulary.pre_tokens(text))

    def of(self, text: str) -> int:
        first, *words = text.split(" ")
        if words and first[-1:].isspace():
            return self.exact(text)
        total = sum(map(self.__getitem__, words))
        return self.exact(text) if total < 0 else total + self.exact(first)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_lengths(load(tokenizer_path)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = WordCounts(load(tokenizer_path), frequent.value)
        for batch in batches:
            n_tokens = [counts.of(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(n_tokens, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    text = whole_text()
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    counted = count_tokens(read_documents(spark, tables_dir), tokenizer_file(TOKENIZER))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)
