"""Pack tokenised documents into training sequences of a fixed capacity.

Harmonic packing: pieces fall into classes by how many of their kind fill a
sequence, and each class fills its own sequences with just that many pieces. No
search for a fitting bin is needed, so every worker packs its documents alone,
and without a shuffle.

Documents are cut so that the classes fit well: first into whole sequences, then
into halves, quarters and so on down to ``LEAST_CUT`` ids. Those fill a sequence
exactly; only the short tails leave a little padding. What is left over at a
worker's end is laid end to end and cut at sequence borders, and the last, partly
filled one is cut into sequences whose lengths are powers of two, which need no
padding.

A null or empty text is a document of the end mark alone. Every input row is
packed as a document of its own, repeated rows included.
"""

from __future__ import annotations

import string
from array import array
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.texts import read_documents, whole_text
from repopulse.llm.vocabulary import PLAIN, Vocabulary, load, tokenizer_file

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
CAPACITY = 4096
LEAST_CUT = 128
# Words kept by a worker before it starts afresh (about 100 MB).
CACHED_WORDS = 500_000
ROWS_PER_BATCH = 2_000
ID_BYTES = 4
# Apostrophes are left out: the tokenizer keeps endings such as 's together.
SIGNS = string.punctuation.replace("'", "")


class Piece(NamedTuple):
    doc_id: int
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (
            self._replace(ids=self.ids[: at * ID_BYTES]),
            self._replace(ids=self.ids[at * ID_BYTES :], start=self.start + at),
        )


class WordIds(dict):
    """Ids, as little-endian 32-bit numbers, of words between ASCII white space.

    This tokenizer drops white space and never joins what it separates, so a
    document's ids are those of its words in turn. It also parts letters from
    signs. Most new words are letters, perhaps with signs after them, and are
    split without its pattern.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        text = word.decode()
        letters = text.rstrip(SIGNS)
        if letters.isalpha() and PLAIN.fullmatch(letters):
            spelled = (letters.lower() if self.vocabulary.lower_cases else letters).translate(self.vocabulary.spelling)
            ids = array("I", [token.id for token in self.vocabulary.model.tokenize(spelled)]).tobytes()
            if len(letters) < len(text):
                ids += self[text[len(letters) :].encode()]
        else:
            ids = array("I", self.vocabulary.ids(text)).tobytes()
        self[word] = ids
        return ids


def pieces_of(doc_id: int, ids: bytes, capacity: int) -> Iterator[Piece]:
    """One document cut into whole sequences, then halves, quarters and so on, then its tail."""
    rest = Piece(doc_id, 0, ids, len(ids) // ID_BYTES)
    size = capacity
    while rest.length and size >= LEAST_CUT:
        if rest.length >= size:
            piece, rest = rest.cut(size)
            yield piece
        else:
            size //= 2
    if rest.length:
        yield rest


def sequences(pieces: Iterator[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Pieces grouped into sequences; holds less than one sequence of each class."""
    classes: dict[int, list[Piece]] = defaultdict(list)
    for piece in pieces:
        count = capacity // piece.length
        classes[count].append(piece)
        if len(classes[count]) == count:
            yield classes.pop(count)
    left = [piece for count in sorted(classes) for piece in classes[count]]
    total = sum(piece.length for piece in left)
    while total:
        room = capacity if total >= capacity else 1 << (total.bit_length() - 1)
        total -= room
        filled = []
        while room:
            piece = left.pop(0)
            if piece.length > room:
                piece, after = piece.cut(room)
                left.insert(0, after)
            filled.append(piece)
            room -= piece.length
        yield filled


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: its document, place there, ids (little-endian 32-bit), sequence and place in that.

    ``capacity`` must be a power of two.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(load(tokenizer_path))
        end = array("I", [end_id]).tobytes()

        def pieces() -> Iterator[Piece]:
            for batch in batches:
                for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                    ids = b"".join(map(words.__getitem__, text.as_py().split())) + end
                    yield from pieces_of(doc_id.as_py(), ids, capacity)

        rows = []
        # Sequence ids are unique across tasks: the task's partition, then a running number.
        number = TaskContext.get().partitionId() << 40
        for filled in sequences(pieces(), capacity):
            offset = 0
            for piece in filled:
                rows.append((piece.doc_id, piece.start, piece.length, piece.ids, piece.doc_tokens, number, offset))
                offset += piece.length
            number += 1
            if len(rows) >= ROWS_PER_BATCH:
                yield _batch(rows, batch_schema)
                rows = []
        if rows:
            yield _batch(rows, batch_schema)

    batch_schema = _arrow_schema(docs)
    return docs.select("doc_id", whole_text().cast("binary").alias("text")).mapInArrow(run, schema)


def _arrow_schema(docs: DataFrame) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_type

    long = pa.int64()
    return pa.schema(
        [
            ("doc_id", to_arrow_type(docs.schema["doc_id"].dataType)),
            ("start", long),
            ("length", long),
            ("ids", pa.binary()),
            ("doc_tokens", long),
            ("sequence_id", long),
            ("offset", long),
        ]
    )


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def packed_pieces(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The packing of ``docs`` with a checksum of each piece's ids in their place."""
    return pack(docs, tokenizer_path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packed_pieces(read_documents(spark, tables_dir), tokenizer_file(TOKENIZER))
