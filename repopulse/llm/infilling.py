"""Rearrange documents so that a model learns to fill in the middle.

Each text is cut in two places, at borders between runs of Latin letters and single
other characters, and written as prefix, suffix, middle (``psm``) or suffix, prefix,
middle (``spm``) with a mark before each part. A share of the texts stays ``plain``,
and so do empty texts and those that hold a mark themselves, so that every output
can be turned back into its text.

Cuts are drawn by rank among a text's units, but a text is cut at code points. An
indexable skip list translates: every link of its lanes knows how many units and how
many code points it skips, and a search descends from the widest lane to the single
units, adding up both until it stands exactly at the rank.

The draw depends on the ``doc_id`` alone, so a document comes out the same in every
run and wherever it is processed. A missing ``doc_id`` draws like an empty one, a null
text counts as an empty one, and every input row gives one result row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.texts import read_documents, whole_text

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
PLAIN_PERCENT = 10
SPM_PERCENT = 20
SEED = 1
# Links of a lane that one link of the lane above spans.
SPAN = 16


def unit_starts(text: str) -> np.ndarray:
    """Where units begin, in code points: runs of A-Z and a-z, and every other character."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    letter = ((points | 32) - ord("a")) < 26  # unsigned, so smaller code points wrap around
    starts = ~letter
    starts[1:] |= letter[1:] & ~letter[:-1]
    starts[:1] = True
    return np.flatnonzero(starts)


class UnitLanes:
    """An indexable skip list over the units of a text."""

    def __init__(self, text: str):
        starts = unit_starts(text)
        self.units = len(starts)
        points = np.diff(starts, append=len(text))
        # From the single units up; each link as (units, code points) that it skips.
        self.lanes = [(np.ones(self.units, np.int64), points)]
        while len(points) > SPAN:
            firsts = np.arange(0, len(points), SPAN)
            units, points = (np.add.reduceat(widths, firsts) for widths in self.lanes[-1])
            self.lanes.append((units, points))

    def code_points(self, rank: int) -> int:
        """The code points of the first ``rank`` units."""
        link = passed = 0
        for units, points in reversed(self.lanes):
            link *= SPAN
            while link < len(units) and units[link] <= rank:
                rank -= int(units[link])
                passed += int(points[link])
                link += 1
        return passed


def rearranged(text: str, draws: list[int], plain_percent: int, spm_percent: int) -> tuple:
    """Units, form, code points of prefix and middle (None if plain), and the text in that form."""
    lanes = UnitLanes(text)
    if not text or draws[2] % 100 >= 100 - plain_percent or any(mark in text for mark in MARKS):
        return lanes.units, "plain", None, None, text
    first, second = (lanes.code_points(rank) for rank in sorted(draw % (lanes.units + 1) for draw in draws[:2]))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if draws[3] % 100 < spm_percent:
        form, output = "spm", SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    else:
        form, output = "psm", PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle
    return lanes.units, form, first, second - first, output


def document_draws(doc_id: Column, seed: int) -> Column:
    """Four numbers below 2**32 from a hash of the seed and the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)])


def fill_in_middle(
    docs: DataFrame, plain_percent: int = PLAIN_PERCENT, spm_percent: int = SPM_PERCENT, seed: int = SEED
) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of every row; ``n`` counts the text's units."""
    kinds = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.string()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, draws = batch.column("text"), batch.column("draws").to_pylist()
            rows = [rearranged(text.as_py(), drawn, plain_percent, spm_percent) for text, drawn in zip(texts, draws)]
            columns = zip(*rows) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(values, kind) for values, kind in zip(columns, kinds.values()))],
                names=["doc_id", *kinds],
            )

    rows = docs.select("doc_id", whole_text().alias("text"), document_draws(F.col("doc_id"), seed).alias("draws"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"doc_id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    )


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made of. Its marks are the only ones in it."""
    parts = F.split(output, "|".join(MARKS), -1)
    psm, spm = (F.concat(*[parts[at] for at in order]) for order in ((1, 3, 2), (2, 3, 1)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def infilling_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document is cut for infilling, with digests of its new form and of the text rebuilt from that."""
    return fill_in_middle(read_documents(spark, tables_dir)).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
