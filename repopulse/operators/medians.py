"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _holds_middle(before: Column, upto: Column, total: Column) -> Column:
    """Whether the places after ``before`` up to ``upto`` hold a middle one of ``total`` places."""
    return (2 * before <= total) & (2 * upto >= total)


def exact_medians(rows: DataFrame, keys: list[str], value: str, step: int) -> DataFrame:
    """(keys, rows_counted, median) per group; for an even number, the mean of the middle two values.

    ``value`` is a column of whole numbers; keys and values are not NULL. No task has to hold a
    group: equal values are counted first, then the counts are added up in steps of ``step``. Only
    the one or two steps around the middle are looked into value by value.
    """
    n = F.col("n")
    values = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n")).withColumn("step", F.floor(F.col(value) / step))

    group = Window.partitionBy(*keys)
    steps = values.groupBy(*keys, "step").agg(F.sum("n").alias("n"))
    placed = steps.select(
        *keys, "step", "n", F.sum("n").over(group.orderBy("step")).alias("upto"), F.sum("n").over(group).alias("total")
    )
    middle = placed.where(_holds_middle(F.col("upto") - n, F.col("upto"), F.col("total"))).select(
        *keys, "step", "total", (F.col("upto") - n).alias("before_step")
    )

    in_step = F.sum("n").over(Window.partitionBy(*keys, "step").orderBy(value))
    found = values.join(middle, [*keys, "step"]).withColumn("upto", F.col("before_step") + in_step)
    return (
        found.where(_holds_middle(F.col("upto") - n, F.col("upto"), F.col("total")))
        .groupBy(*keys)
        .agg(F.max("total").alias("rows_counted"), F.avg(value).alias("median"))
    )
