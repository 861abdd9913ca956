"""Connected components of a graph given as a table of links.

First, every task merges the links it reads: those that connect nothing new go, and what
is left is at most one link per node. While many links remain, rounds of random contraction
follow. The last ``LINKS_AT_ONCE``, which any task can hold, are merged in one go.

Each round gives every node a random rank, lets it join its neighbour of lowest
rank (or stay, if its own is lowest), and contracts what joined into one node.
Ranks are drawn anew each round, so that in expectation a fixed share of the
nodes disappears whatever the graph looks like: long chains take a number of
rounds that grows with the logarithm of their length. Only links between
different contracted nodes go on to the next round, so the tables shrink as well.

Each round is one aggregation and two joins over the links that remain. No
node's links are ever gathered in one place: minima are taken map-side first,
and joins on a node with very many links are split by Spark. Every round's tables
are written to the shared checkpoint folder and read back, which keeps plans
short and size estimates fresh, and lets the job go on when an executor is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions import event_leaves
from repopulse.operators.cleaning import clean_events_with
from repopulse.session import new_work_dir


# Nodes that a task holds while it merges links (some 100 MB), and links merged by a single task.
NODES_AT_ONCE = 500_000
LINKS_AT_ONCE = 200_000


class Forest(dict):
    """Merged nodes; each names one closer to its component's smallest node."""

    def top(self, node):
        while (above := self.setdefault(node, node)) != node:
            self[node] = node = self[above]
        return node

    def merge(self, links: Iterable[tuple]) -> None:
        for a, b in links:
            a, b = self.top(a), self.top(b)
            if a != b:
                self[max(a, b)] = min(a, b)


def merged_links(pairs: DataFrame) -> DataFrame:
    """(a, b): every node ``a`` that a task's links connect with a smaller one, and the smallest, ``b``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = Forest()

        def links() -> pa.RecordBatch:
            found = [(node, forest.top(node)) for node, above in forest.items() if node != above]
            columns = zip(*found) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names=["a", "b"])

        for batch in batches:
            kinds = [column.type for column in batch.columns]
            forest.merge(zip(*(column.to_pylist() for column in batch.columns)))
            if len(forest) >= NODES_AT_ONCE:
                yield links()
                forest.clear()
        if forest:
            yield links()

    known = pairs.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    return known.mapInArrow(run, known.schema)


def _links(pairs: DataFrame) -> DataFrame:
    """Each link between two different nodes once, as (a, b) with a < b."""
    return (
        pairs.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """(node, root) for every node that a pair (a, b) links to another one.

    ``root`` is some node of the component, the same for all its nodes. Nodes that
    only pairs with themselves or with NULL name are left out.
    """
    spark = pairs.sparkSession
    folder = new_work_dir(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    joined = []
    links = stored(_links(merged_links(pairs)), "links-0")
    while remaining := links.count():
        turn = len(joined)
        if remaining <= LINKS_AT_ONCE:
            last = merged_links(links.repartition(1)).select(F.col("a").alias("node"), F.col("b").alias("root"))
            tops = last.select(F.col("root").alias("node"), "root").distinct()
            joined.append(stored(last.union(tops), f"step-{turn}"))
            break
        rank = lambda node: F.struct(F.xxhash64(F.lit(turn), node).alias("rank"), F.col(node).alias("node"))
        both_ways = links.select("a", "b").union(links.select("b", "a"))
        lowest = both_ways.groupBy("a").agg(F.min(rank("b")).alias("other"))
        step = stored(lowest.select(F.col("a").alias("node"), F.least(rank("a"), "other")["node"].alias("root")), f"step-{turn}")
        joined.append(step)
        a_root = step.select(F.col("node").alias("a"), F.col("root").alias("a_root"))
        b_root = step.select(F.col("node").alias("b"), F.col("root").alias("b_root"))
        contracted = links.join(a_root, "a").join(b_root, "b").select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
        links = stored(_links(contracted), f"links-{turn + 1}")

    if not joined:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    # Follow the steps from the last one back: each names where the one before it ended.
    roots = joined[-1]
    for turn in range(len(joined) - 2, -1, -1):
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = joined[turn].join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
        roots = stored(roots, f"roots-{turn}")
    return roots


def activity_edges(events: DataFrame) -> DataFrame:
    """Distinct (actor_id, project_name) links of clean events with both values present."""
    clean = clean_events_with(events, event_leaves(events)["actor_id"].alias("actor_id"))
    return (
        clean.where(F.col("actor_id").isNotNull() & F.col("project_name").isNotNull())
        .select("actor_id", "project_name")
        .distinct()
    )


def project_components(edges: DataFrame) -> DataFrame:
    """(project_name, component, projects_in_component); component is the smallest
    project name of the component in binary order.

    Each actor's projects are all linked to the first of them, so an actor with
    very many projects costs one link per project, never their pairs.
    """
    edges = edges.select("actor_id", "project_name")
    first = edges.groupBy("actor_id").agg(F.min("project_name").alias("first_project"))
    pairs = edges.join(first, "actor_id").select(F.col("first_project").alias("a"), F.col("project_name").alias("b"))
    roots = connected_components(pairs)
    projects = edges.select("project_name").distinct()
    labelled = projects.join(roots.withColumnRenamed("node", "project_name"), "project_name", "left").select(
        "project_name", F.coalesce("root", "project_name").alias("root")
    )
    components = labelled.groupBy("root").agg(
        F.min("project_name").alias("component"), F.count(F.lit(1)).alias("projects_in_component")
    )
    return labelled.join(components, "root").select("project_name", "component", "projects_in_component")


def actor_project_components(events: DataFrame) -> DataFrame:
    return project_components(activity_edges(events).checkpoint())
