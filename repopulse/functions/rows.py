"""Row selection that keeps expensive projections from being copied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` for which ``condition`` is true.

    A ``where`` on a column computed by an expensive expression (a JSON parse,
    a timestamp parse) is pushed below the projection that computes it, and
    Spark then evaluates the expression once for the filter and again for the
    projection. Here the selection happens inside an expression instead: each
    row becomes a one-element array that is filtered and unpacked, which the
    optimizer does not move.
    """
    row = F.struct(*[F.col(name).alias(name) for name in df.columns])
    return df.select(F.inline(F.filter(F.array(row), lambda _: condition)))
