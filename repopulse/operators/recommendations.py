"""Recommend projects to watch next, learned from who watches what.

A project scores by its share of all watches, plus what an account's own watches say:
people who watched one project often go on to certain others. Each watch is linked with
the few that the same account made next, so the links grow with the watches and not with
the square of an account's. How much the links count against plain popularity is itself
learned, from watches that were hidden before.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.functions import event_leaves, event_time
from repopulse.operators.cleaning import WATCH_EVENT, clean_events_with, filter_event_type

PLACES = 10
# Watches linked with the ones an account made next, and links kept for each project.
NEXT_WATCHES = 3
LINKS = 20
# Watches added to each project's own, so that a link seen once or twice weighs little.
PRIOR_WATCHES = 20
# How much links may count; 0 is plain popularity.
LINK_WEIGHTS = [0.0, 0.03, 0.1, 0.3, 1.0]


def watched_projects(events: DataFrame) -> DataFrame:
    """(actor_id, project_name, at): each account's watched projects, with the time of the first watch."""
    leaves = event_leaves(events)
    clean = clean_events_with(events, leaves["actor_id"].alias("actor_id"), event_time(leaves["created_at"]).alias("at"))
    named = filter_event_type(clean, WATCH_EVENT).where(F.col("actor_id").isNotNull() & F.col("project_name").isNotNull())
    return named.groupBy("actor_id", "project_name").agg(F.min("at").alias("at"))


def project_links(watches: DataFrame, sizes: DataFrame) -> DataFrame:
    """(project_name, linked, strength): the ``LINKS`` projects most often watched soon before or after each one."""
    order = Window.partitionBy("actor_id").orderBy("at", "project_name")
    later = F.array(*[F.lead("project_name", step).over(order) for step in range(1, NEXT_WATCHES + 1)])
    pairs = watches.select("project_name", later.alias("later")).select("project_name", F.explode(F.array_compact("later")).alias("linked"))
    both_ways = pairs.union(pairs.select("linked", "project_name"))
    counts = both_ways.groupBy("project_name", "linked").agg(F.count(F.lit(1)).alias("n"))
    best = Window.partitionBy("project_name").orderBy(F.col("n").desc(), "linked")
    kept = counts.withColumn("place", F.row_number().over(best)).where(F.col("place") <= LINKS)
    return kept.join(sizes.select("project_name", "watchers"), "project_name").select(
        "project_name", "linked", (F.col("n") / (F.col("watchers") + PRIOR_WATCHES)).alias("strength")
    )


def candidates(watches: DataFrame, places: int = PLACES) -> DataFrame:
    """(actor_id, project_name, share, links) of projects new to each account.

    They hold its best ``places`` under any weight of the links: all projects linked with its
    watches, and enough of the most-watched ones that ``places`` are left after leaving out
    those it knows.
    """
    sizes = watches.groupBy("project_name").agg(F.count(F.lit(1)).alias("watchers")).checkpoint()
    known = watches.groupBy("actor_id").agg(F.count(F.lit(1)).cast("int").alias("n_known"))
    total = sizes.agg(F.sum("watchers")).first()[0] or 0
    needed = (known.agg(F.max("n_known")).first()[0] or 0) + places
    popular = sizes.orderBy(F.col("watchers").desc(), "project_name").limit(needed)
    # One row for each place that some account needs, which the busiest account bounds.
    everything = Window.partitionBy(F.lit(0)).orderBy(F.col("watchers").desc(), "project_name")
    ranked = popular.select("project_name", F.row_number().over(everything).alias("place"))

    zero = F.lit(0.0)
    wanted = known.select("actor_id", F.explode(F.sequence(F.lit(1), F.col("n_known") + places)).alias("place"))
    from_top = wanted.join(ranked, "place").select("actor_id", "project_name", zero.alias("links"), F.lit(False).alias("known"))
    linked = watches.select("actor_id", "project_name").join(project_links(watches, sizes), "project_name")
    from_links = linked.select("actor_id", F.col("linked").alias("project_name"), F.col("strength").alias("links"), F.lit(False).alias("known"))
    seen = watches.select("actor_id", "project_name", zero.alias("links"), F.lit(True).alias("known"))
    new = (
        from_top.union(from_links)
        .union(seen)
        .groupBy("actor_id", "project_name")
        .agg(F.sum("links").alias("links"), F.bool_or("known").alias("known"))
        .where(~F.col("known"))
    )
    return new.join(sizes, "project_name").select(
        "actor_id", "project_name", (F.col("watchers") / F.lit(float(max(total, 1)))).alias("share"), "links"
    )


def _score(link_weight: float) -> Column:
    return F.col("share") + F.lit(link_weight) * F.col("links")


def _place(link_weight: float) -> Column:
    order = Window.partitionBy("actor_id").orderBy(_score(link_weight).desc(), "project_name")
    return F.row_number().over(order)


@dataclass
class Recommendations:
    """The recommendations, and how often they would have named a hidden watch."""

    rows: DataFrame
    link_weight: float
    hidden: int
    hits: int
    popular_hits: int


def hide_one_each(watches: DataFrame) -> DataFrame:
    """(actor_id, project_name): one watched project of every account with two or more, chosen at random."""
    draw = F.min(F.struct(F.xxhash64("actor_id", "project_name"), "project_name"))
    chosen = watches.groupBy("actor_id").agg(draw["project_name"].alias("project_name"), F.count(F.lit(1)).alias("n"))
    return chosen.where(F.col("n") > 1).select("actor_id", "project_name")


def hidden_hits(watches: DataFrame, places: int = PLACES) -> DataFrame:
    """(tuning, hidden, hits_0, hits_1, ...): hidden watches that would have been recommended, by link weight.

    Half of the accounts, those ``tuning``, serve to choose the weight; the others to report.
    """
    hidden = hide_one_each(watches).checkpoint()
    offered = candidates(watches.join(hidden, ["actor_id", "project_name"], "left_anti").checkpoint(), places)
    ranked = offered.select("actor_id", "project_name", *[_place(weight).alias(f"place_{i}") for i, weight in enumerate(LINK_WEIGHTS)])
    hits = [F.count_if(F.col(f"place_{i}") <= places).alias(f"hits_{i}") for i in range(len(LINK_WEIGHTS))]
    return (
        hidden.join(ranked, ["actor_id", "project_name"], "left")
        .groupBy((F.pmod(F.xxhash64("actor_id"), F.lit(2)) == 0).alias("tuning"))
        .agg(F.count(F.lit(1)).alias("hidden"), *hits)
    )


def recommend_projects(events: DataFrame, places: int = PLACES) -> Recommendations:
    """The ``places`` best new projects of every account: (actor_id, place, project_name, score).

    Needs the session's checkpoint directory.
    """
    watches = watched_projects(events).checkpoint()
    found = {row.tuning: row for row in hidden_hits(watches, places).collect()}
    hits = lambda tuning, i: found[tuning][f"hits_{i}"] if tuning in found else 0
    best = max(range(len(LINK_WEIGHTS)), key=lambda i: (hits(True, i), -i))
    weight = LINK_WEIGHTS[best]
    rows = (
        candidates(watches, places)
        .select("actor_id", _place(weight).alias("place"), "project_name", _score(weight).alias("score"))
        .where(F.col("place") <= places)
    )
    return Recommendations(rows, weight, found[False].hidden if False in found else 0, hits(False, best), hits(False, 0))
