"""Approximate versions of the activity counts, for cheap answers at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.functions import event_leaves
from repopulse.operators.cleaning import WATCH_EVENT, clean_events, clean_events_with, filter_event_type


# Seed of the event sample, fixed so that estimates repeat from run to run.
SAMPLE_SEED = 20240108


def approx_events_per_hour_sampled(events: DataFrame, fraction: float = 0.1, seed: int = SAMPLE_SEED) -> DataFrame:
    """(hour, total_events_estimate) from a Bernoulli sample of the events.

    Each event is kept independently with probability ``fraction`` before the
    cleaning rule applies; counts are scaled by 1 / fraction. The relative
    error of an hour with c events is about sqrt((1 - f) / (f c)). The seed is
    fixed by default, so a rerun (or a retried task) draws the same sample.
    """
    sampled = clean_events(events.sample(withReplacement=False, fraction=fraction, seed=seed))
    return sampled.groupBy("hour").agg(
        F.round(F.count(F.lit(1)) / F.lit(fraction)).cast("bigint").alias("total_events_estimate")
    )


def approx_hourly_count_quantiles(counts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per hour: number of projects and approximate p50, p90 and p99 of events per project.

    ``counts`` is (project_name, hour, event_count). ``percentile_approx`` keeps
    a mergeable sketch per group; with ``accuracy`` a the rank error is at most
    n / a.
    """
    quantiles = F.percentile_approx("event_count", [0.5, 0.9, 0.99], accuracy)
    return counts.groupBy("hour").agg(F.count(F.lit(1)).alias("projects"), quantiles.alias("q")).select(
        "hour",
        "projects",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_top_watched(clean: DataFrame, n: int = 20, tracked: int = 20_000) -> DataFrame:
    """Heavy hitters of watch events in one pass: (project_name, watch_events_estimate).

    A frequent-items sketch of at most ``tracked`` projects is built in every task
    and merged; with N watch events an estimate is off by less than 3.5 N / tracked.
    Watch events without a project name count as one group.
    """
    watch = filter_event_type(clean, WATCH_EVENT)
    top = watch.agg(F.expr(f"approx_top_k(project_name, {n}, {tracked})").alias("top"))
    return top.select(F.inline("top").alias("project_name", "watch_events_estimate")).orderBy(
        F.col("watch_events_estimate").desc(), F.col("project_name").asc_nulls_first()
    )


def approx_watchers_per_project(events: DataFrame, lg_registers: int = 14) -> DataFrame:
    """(project_name, watchers_estimate, watch_events): distinct watching actors per project from
    a HyperLogLog sketch, beside the exact watch count.

    A sketch holds only the actors it has seen while they are few, so the many
    small projects take little room; ``lg_registers`` bounds it for large ones (2 to
    that power registers, about 1% standard error at 14).
    """
    clean = clean_events_with(events, event_leaves(events)["actor_id"].alias("actor_id"))
    sketched = filter_event_type(clean, WATCH_EVENT).groupBy("project_name").agg(
        F.hll_sketch_agg("actor_id", F.lit(lg_registers)).alias("actors"), F.count(F.lit(1)).alias("watch_events")
    )
    estimate = F.coalesce(F.hll_sketch_estimate("actors"), F.lit(0)).cast("bigint")
    return sketched.select("project_name", estimate.alias("watchers_estimate"), "watch_events")
