"""A learned classifier of automated commit authors.

The fixed rule (an email containing 'bot@') misses many automated accounts and
flags some people. This model learns from reviewed labels, using features of
the email text and of the commits and events each email appears in. Features
are aggregated per email by Spark; the model is an MLlib logistic regression,
trained and applied as distributed jobs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repopulse.functions import event_leaves, event_time, hour_of_day

HOLDOUT_BUCKETS = 5
HOLDOUT_BUCKET = 0
# Share of held-out emails that the second accuracy figure may leave out, as verdicts can be wrong.
DOUBTFUL_SHARE = 0.02

# Case-insensitive patterns of automation in emails, author names and logins.
AUTOMATION_WORDS = r"(?i)(bot|automation|automated|ci|build|deploy|action|dependabot|renovate|release)"
BOT_SUFFIX = r"(?i)\[bot\]"


def latest_labels(labels: DataFrame) -> DataFrame:
    """(email, is_bot): the verdict with the latest ``labeled_at`` per email."""
    return labels.groupBy("email").agg(F.max_by("is_bot", "labeled_at").alias("is_bot"))


def is_held_out(email: Column) -> Column:
    """The fixed fifth of emails kept out of training, chosen by a hash of the email."""
    return F.pmod(F.xxhash64(email), F.lit(HOLDOUT_BUCKETS)) == HOLDOUT_BUCKET


def _share(condition: Column) -> Column:
    return F.avg(condition.cast("double"))


def author_features(events: DataFrame) -> DataFrame:
    """One row per distinct non-NULL commit author email with numeric features."""
    leaves = event_leaves(events)
    commits = events.select(
        leaves["type"].alias("type"),
        leaves["repo_name"].alias("repo_name"),
        F.col("actor.login").alias("actor_login") if "actor" in events.columns else F.col("actor_login"),
        hour_of_day(event_time(leaves["created_at"])).alias("hour"),
        F.explode(leaves["commits"]).alias("commit"),
    )
    email_col = "commit.author.email" if "actor" in events.columns else "commit.author_email"
    name_col = "commit.author.name" if "actor" in events.columns else "commit.author_name"
    rows = commits.select(
        F.col(email_col).alias("email"),
        F.col(name_col).alias("author_name"),
        F.col("commit.message").alias("message"),
        "actor_login",
        "repo_name",
        "hour",
    ).where(F.col("email").isNotNull())
    email = F.col("email")
    local = F.substring_index(email, "@", 1)
    per_email = rows.groupBy("email").agg(
        F.log1p(F.count(F.lit(1))).alias("log_commits"),
        F.log1p(F.approx_count_distinct("repo_name")).alias("log_repos"),
        F.log1p(F.approx_count_distinct("actor_login")).alias("log_actors"),
        F.log1p(F.approx_count_distinct("hour")).alias("log_hours"),
        _share(F.col("actor_login").rlike(BOT_SUFFIX)).alias("bot_login_share"),
        _share(F.col("actor_login").rlike(AUTOMATION_WORDS)).alias("automation_login_share"),
        _share(F.col("author_name").rlike(AUTOMATION_WORDS)).alias("automation_name_share"),
        F.log1p(F.avg(F.length("message"))).alias("log_message_length"),
        _share(F.col("message").rlike(r"(?i)^(bump|update|chore|release|merge|auto)")).alias("routine_message_share"),
    )
    return per_email.select(
        "*",
        email.rlike(AUTOMATION_WORDS).cast("double").alias("email_automation"),
        email.rlike(BOT_SUFFIX).cast("double").alias("email_bot_suffix"),
        email.like("%bot@%").cast("double").alias("email_bot_at"),
        email.rlike(r"(?i)noreply").cast("double").alias("email_noreply"),
        local.rlike(r"\d").cast("double").alias("email_local_digits"),
        F.log1p(F.length(local)).alias("log_local_length"),
        (email != F.trim(email)).cast("double").alias("email_padded"),
    ).na.fill(0.0)


FEATURES = [
    "log_commits",
    "log_repos",
    "log_actors",
    "log_hours",
    "bot_login_share",
    "automation_login_share",
    "automation_name_share",
    "log_message_length",
    "routine_message_share",
    "email_automation",
    "email_bot_suffix",
    "email_bot_at",
    "email_noreply",
    "email_local_digits",
    "log_local_length",
    "email_padded",
]


@dataclass
class ClassifierResult:
    scores: DataFrame
    heldout: DataFrame

    def confusion(self) -> dict[tuple[bool, bool], int]:
        """Held-out emails by (verdict, prediction)."""
        rows = self.heldout.groupBy((F.col("label") == 1.0).alias("bot"), "is_bot").count().collect()
        return {(row.bot, row.is_bot): row["count"] for row in rows}

    def balanced_accuracy(self, left_out: float = 0.0) -> float | None:
        """Mean of the true-positive and true-negative rates on held-out emails.

        Some verdicts are wrong. ``left_out`` is the share of held-out emails, rounded up, that
        may be left out of the figure; they are chosen among those where verdict and prediction
        differ, so as to raise it most. None if people or bots are missing.
        """
        counts = self.confusion()
        right = {bot: counts.get((bot, bot), 0) for bot in (True, False)}
        wrong = {bot: counts.get((bot, not bot), 0) for bot in (True, False)}
        if not all(right[bot] + wrong[bot] for bot in right):
            return None
        spare = math.ceil(left_out * (sum(right.values()) + sum(wrong.values())))
        rate = lambda bot, less: right[bot] / (right[bot] + wrong[bot] - less) if right[bot] else 0.0
        return max(
            (rate(True, n) + rate(False, min(spare - n, wrong[False]))) / 2 for n in range(min(spare, wrong[True]) + 1)
        )


def bot_author_classifier(events: DataFrame, labels: DataFrame, threshold: float = 0.5) -> ClassifierResult:
    """Train on the labeled emails outside the held-out fifth and score every email.

    Returns the scores (email, bot_score, is_bot) of every distinct commit
    author email, and the held-out labeled emails with their predictions.
    """
    # Training, evaluation and scoring all start from these few columns per email.
    features = author_features(events).checkpoint()
    labeled = features.join(latest_labels(labels), "email").withColumn("label", F.col("is_bot").cast("double"))
    training = labeled.where(~is_held_out(F.col("email")))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01),
        ]
    )
    model = pipeline.fit(training)

    def score(df: DataFrame) -> DataFrame:
        scored = model.transform(df).withColumn("bot_score", vector_to_array("probability")[1])
        return scored.withColumn("is_bot_pred", F.col("bot_score") >= F.lit(threshold))

    scores = score(features).select("email", "bot_score", F.col("is_bot_pred").alias("is_bot"))
    heldout = score(labeled.where(is_held_out(F.col("email")))).select(
        "email", "label", "bot_score", F.col("is_bot_pred").alias("is_bot")
    )
    return ClassifierResult(scores=scores, heldout=heldout)
