"""Store tokenised documents compactly, with quick access to single ones.

Each document's ids, with an end mark, are compressed on their own. Short texts would
hardly shrink that way, so all share a zstandard dictionary trained on the id arrays of
a sample. The store is a folder of Parquet tables:

* ``dictionary`` — one row: the dictionary, its hash, and the bytes per id;
* ``blocks`` — about ``BLOCK_BYTES`` of compressed documents in a row, as ``payload``.
  Beside it stand the hash of their dictionary and the index: the documents' ids, where
  each ends in the payload, and how many token ids of the block come before it;
* ``parts`` — how many token ids come before each written part.

Documents lie in ascending order of ``doc_id``, missing ones first. A reader that wants a
few of them skips blocks by their first and last id and decompresses only what it wants.
Spark commits each table as a whole, so that a lost executor leaves nothing behind.

A null or empty text is stored as the end mark alone. Rows that repeat a ``doc_id`` are
stored as documents of their own.
"""

from __future__ import annotations

import hashlib
import re
import string
from array import array
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from repopulse.llm.texts import read_documents, whole_text
from repopulse.llm.vocabulary import PLAIN, Vocabulary, load, tokenizer_file
from repopulse.session import new_work_dir

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
BLOCK_BYTES = 1 << 20
LEVEL = 3
# What the dictionary is trained on: this many documents, none longer than that many characters.
SAMPLE_DOCUMENTS = 1_000
SAMPLE_CHARACTERS = 20_000
DICTIONARY_BYTES = 1 << 16
# Pieces kept by a worker before it starts afresh (about 150 MB).
CACHED_PIECES = 1_000_000

SIGNS = string.punctuation.replace("'", "")
TWO_SPACES = re.compile(r"\s\s")
BEFORE_WORDS = re.compile(r"(?<=\S)(?=[ \n]\S)")


class PieceIds(dict):
    """Serialized ids of words with the white space before them, for byte-level tokenizers.

    These never join what a single space or line end separates, and split signs off a word
    (but for apostrophes), so that most words are met before.
    """

    def __init__(self, vocabulary: Vocabulary, kind: str):
        self.vocabulary, self.kind = vocabulary, kind

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        word = piece.rstrip(SIGNS)
        if piece[:1] == "\n" and len(piece) > 1 and not piece[1].isspace():
            ids = self["\n"] + self[piece[1:]]
        elif len(word) < len(piece) and word[1:].isalpha():
            ids = self[word] + self[piece[len(word) :]]
        elif piece.lstrip(" ").isalpha() and piece[1:].isalpha() and PLAIN.fullmatch(piece):
            spelled = piece.translate(self.vocabulary.spelling)
            ids = array(self.kind, [token.id for token in self.vocabulary.model.tokenize(spelled)]).tobytes()
        else:
            ids = array(self.kind, self.vocabulary.ids(piece)).tobytes()
        self[piece] = ids
        return ids

    def of(self, text: str) -> bytes:
        if TWO_SPACES.search(text) or "\0" in text:
            pieces = BEFORE_WORDS.split(text)
        else:
            pieces = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
        return b"".join(map(self.__getitem__, pieces))


def id_kind(vocabulary: Vocabulary) -> str:
    """The array type of ids: two bytes where the vocabulary allows, else four."""
    return "H" if vocabulary.tokenizer.get_vocab_size() <= 1 << 16 else "I"


def train_dictionary(docs: DataFrame, tokenizer_path: str) -> bytes:
    """A dictionary from the ids of a bounded random sample."""
    vocabulary = load(tokenizer_path)
    ids = PieceIds(vocabulary, id_kind(vocabulary))
    # About twice as many rows as needed, so that tasks never hand over more than a share each.
    share = min(1.0, 2 * SAMPLE_DOCUMENTS / max(1, docs.count()))
    texts = docs.select("text").sample(share, seed=7).where(F.length("text").between(1, SAMPLE_CHARACTERS))
    sample = texts.limit(SAMPLE_DOCUMENTS).collect()
    arrays = [ids.of(row.text) for row in sample]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:
        # Too little to train on: the sample itself serves.
        return b"".join(arrays)[:DICTIONARY_BYTES]


def _digest(dictionary: bytes) -> str:
    return hashlib.sha256(dictionary).hexdigest()


def compressed_blocks(docs: DataFrame, tokenizer_path: str, dictionary: bytes, end_id: int) -> DataFrame:
    """The rows of table ``blocks``, documents in ascending order of ``doc_id``."""
    doc_type = docs.schema["doc_id"].dataType
    kind = doc_type.simpleString()
    schema = pa.schema(
        [
            ("part", pa.int32()),
            ("first_doc", to_arrow_type(doc_type)),
            ("last_doc", to_arrow_type(doc_type)),
            ("n_ids", pa.int64()),
            ("doc_ids", pa.list_(to_arrow_type(doc_type))),
            ("ends", pa.list_(pa.int64())),
            ("starts", pa.list_(pa.int64())),
            ("dictionary", pa.string()),
            ("payload", pa.binary()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load(tokenizer_path)
        ids, id_type = PieceIds(vocabulary, id_kind(vocabulary)), id_kind(vocabulary)
        end = array(id_type, [end_id]).tobytes()
        shared = zstandard.ZstdCompressionDict(dictionary)
        shared.precompute_compress(level=LEVEL)
        compress = zstandard.ZstdCompressor(dict_data=shared).compress
        part, before = TaskContext.get().partitionId(), 0

        def block(doc_ids: list, frames: list[bytes], counts: list[int]) -> pa.RecordBatch:
            starts = (before + np.cumsum([0, *counts[:-1]])).tolist()
            ends = np.cumsum([len(frame) for frame in frames]).tolist()
            row = [
                part, doc_ids[0], doc_ids[-1], sum(counts), doc_ids, ends, starts, _digest(dictionary), b"".join(frames)
            ]
            return pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, schema)], schema=schema)

        doc_ids, frames, counts, size = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = ids.of(text.as_py()) + end
                frames.append(compress(found))
                doc_ids.append(doc_id)
                counts.append(len(found) // len(end))
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield block(doc_ids, frames, counts)
                    before += sum(counts)
                    doc_ids, frames, counts, size = [], [], [], 0
        if doc_ids:
            yield block(doc_ids, frames, counts)

    # Documents without an id are many in the worst case: their text's hash spreads them over tasks.
    order = ["doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text"))]
    ordered = docs.select("doc_id", whole_text().alias("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.mapInArrow(
        run,
        f"part int, first_doc {kind}, last_doc {kind}, n_ids bigint, doc_ids array<{kind}>, "
        "ends array<bigint>, starts array<bigint>, dictionary string, payload binary",
    )


def write_tokens(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID) -> None:
    """Store the ids of every document of ``docs`` in a new folder ``path``."""
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer_path)
    id_bytes = array(id_kind(load(tokenizer_path))).itemsize
    spark.createDataFrame(
        [(_digest(dictionary), id_bytes, bytearray(dictionary))], "hash string, id_bytes int, content binary"
    ).coalesce(1).write.parquet(f"{path}/dictionary")
    blocks = compressed_blocks(docs, tokenizer_path, dictionary, end_id)
    blocks.write.option("compression", "none").parquet(f"{path}/blocks")
    # One row for each written part, so a single task can add them up.
    parts = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    earlier = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts.select("part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("part_start")).write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str, doc_ids: list | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of the stored documents, or of those with one of ``doc_ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian 32-bit numbers.
    """
    shared = spark.read.parquet(f"{path}/dictionary").first()
    blocks = spark.read.parquet(f"{path}/blocks")
    kind = blocks.schema["first_doc"].dataType
    if doc_ids is not None:
        # A block that begins with missing ids has no first one.
        opens, closes = F.col("first_doc"), F.col("last_doc")
        wanted = [(opens.isNull() | (opens <= doc_id)) & (closes >= doc_id) for doc_id in doc_ids]
        blocks = blocks.where(reduce(Column.__or__, wanted, F.lit(False)))
    content, digest, id_type = bytes(shared.content), shared.hash, f"<u{shared.id_bytes}"
    names = ["doc_id", "start", "n_tokens", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content)).decompress
        for batch in batches:
            for block in batch.to_pylist():
                if block["dictionary"] != digest:
                    raise ValueError(f"block needs dictionary {block['dictionary']}, the store has {digest}")
                rows = []
                for at, (doc_id, start, end) in enumerate(zip(block["doc_ids"], block["starts"], block["ends"])):
                    if doc_ids is None or doc_id in doc_ids:
                        frame = block["payload"][block["ends"][at - 1] if at else 0 : end]
                        ids = np.frombuffer(decompress(frame), id_type)
                        rows.append((doc_id, block["part_start"] + start, len(ids), ids.astype("<u4").tobytes()))
                columns = zip(*rows) if rows else [()] * len(names)
                kinds = [to_arrow_type(kind), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    placed = blocks.join(F.broadcast(spark.read.parquet(f"{path}/parts")), "part").select(
        "part_start", "doc_ids", "starts", "ends", "dictionary", "payload"
    )
    return placed.mapInArrow(run, f"doc_id {kind.simpleString()}, start bigint, n_tokens bigint, ids binary")


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the token store, and a checksum of its ids as read back from there."""
    path = new_work_dir(spark, "token-store")
    write_tokens(read_documents(spark, tables_dir), tokenizer_file(TOKENIZER), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
