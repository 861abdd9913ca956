"""Find credentials in documents with a trigram inverted index.

Each rule is a regular expression. The trigrams that its matches must contain
(:mod:`repopulse.llm.trigrams`) are looked up in postings lists of documents;
intersecting those lists leaves the few candidates whose text the expression is
run on. A rule whose matches need no particular trigram (any long hexadecimal
run) is run on every text.

Results count code points. A null or empty text has no spans. Every input row
gives one result row, repeated rows included; rows that share a ``doc_id``, or
have none, only share candidates, which the expressions then settle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.texts import read_documents, whole_text
from repopulse.llm.trigrams import Query, required_trigrams


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


ASSIGN = Rule(
    "assign",
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    group=2,
    least=6,
)
ACCESS = Rule("access", r"AKIA[A-Z0-9]+", group=0, least=20)
HEX = Rule("hex", r"[0-9a-f]+", group=0, least=24)
# Credentials with a fixed form of their own, found beside the general ones.
PRIVATE_KEY = Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", group=0, least=1)
HOST_TOKEN = Rule("host_token", r"gh[pousr]_[A-Za-z0-9]+", group=0, least=40)
BASE_RULES = [ASSIGN, ACCESS, HEX]
RULES = [*BASE_RULES, PRIVATE_KEY, HOST_TOKEN]

CHUNK = 256
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, doc_key): which documents contain which of ``trigrams``, letter case aside."""
    low = F.lower(whole_text())
    found = F.array_compact(F.array(*[F.when(F.contains(low, F.lit(t)), F.lit(t)) for t in trigrams]))
    return docs.select(F.explode(found).alias("trigram"), _doc_key().alias("doc_key"))


def _doc_key() -> Column:
    """A number for ids of any type. Documents that share one by chance only share candidates."""
    return F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("text"))


def _holds(query: Query, present: Column) -> Column:
    """Whether the set of trigrams ``present`` satisfies ``query``."""
    both, either = lambda a, b: a & b, lambda a, b: a | b
    has = lambda trigrams: reduce(both, [F.array_contains(present, t) for t in sorted(trigrams)])
    return reduce(both, [reduce(either, [has(option) for option in clause]) for clause in query])


def candidates(postings: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """(doc_key, kinds): the rules whose trigram query each document satisfies."""
    present = postings.groupBy("doc_key").agg(F.collect_set("trigram").alias("present"))
    kinds = F.array_compact(
        F.array(*[F.when(_holds(query, F.col("present")), F.lit(kind)) for kind, query in queries.items()])
    )
    return present.select("doc_key", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _rule_spans(rule: Rule, rank: int, text: Column) -> Column:
    """Matches of one rule in ``text``, leftmost first and not overlapping.

    Splitting at the matches gives the text between them; the running length of
    both gives the positions. Spans are gathered ``CHUNK`` matches at a time, because
    adding to a list copies it.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        keep = F.length(part["value"]) >= rule.least
        return F.struct(
            end.alias("at"), F.when(keep, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans")
        )

    nothing = F.array().cast(SPANS)

    def add_chunk(done: Column, chunk: Column) -> Column:
        found = F.aggregate(chunk, F.struct(done["at"].alias("at"), nothing.alias("spans")), add)
        # The struct is taken apart once, so that the chunk is not walked for each of its fields.
        return F.aggregate(
            F.array(found),
            done,
            lambda done, found: F.struct(found["at"].alias("at"), F.concat(done["spans"], F.array(found["spans"])).alias("spans")),
        )

    chunks = F.transform(F.sequence(F.lit(1), F.size(parts), F.lit(CHUNK)), lambda at: F.slice(parts, at, CHUNK))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("spans"))
    spans = F.aggregate(chunks, start, add_chunk, lambda done: F.flatten(done["spans"]))
    return F.when(text.rlike(rule.pattern), spans).otherwise(nothing)


def _with_spans(docs: DataFrame, kept: list[str], rules: list[Rule]) -> DataFrame:
    """(row, text, spans): the columns ``kept`` as a struct, the whole text and its spans."""
    queries = {rule.kind: query for rule in rules if (query := required_trigrams(rule.pattern))}
    trigrams = sorted({t for query in queries.values() for clause in query for option in clause for t in option})
    matched = candidates(trigram_postings(docs, trigrams), queries)
    text = F.col("text")
    spans = [
        F.when(F.array_contains("kinds", rule.kind), _rule_spans(rule, rank, text)).otherwise(F.array().cast(SPANS))
        if rule.kind in queries
        else _rule_spans(_long_runs_only(rule), rank, text)
        for rank, rule in enumerate(rules)
    ]
    return (
        docs.select(F.struct(*kept).alias("row"), whole_text().alias("text"), _doc_key().alias("doc_key"))
        .join(matched, "doc_key", "left")
        .select("row", "text", F.array_sort(F.concat(*spans)).alias("spans"))
    )


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """(doc_id, text, spans): every secret as (start, rank, end, kind), ordered; ``end`` is exclusive."""
    return _with_spans(docs, ["doc_id"], rules).select("row.doc_id", "text", "spans")


def _long_runs_only(rule: Rule) -> Rule:
    """A whole-match rule over one character class: matches are maximal runs, so the
    expression can ask for the least length itself and skip the short runs."""
    if rule.group == 0 and rule.pattern.startswith("[") and rule.pattern.endswith("]+"):
        return Rule(rule.kind, f"{rule.pattern[:-1]}{{{rule.least},}}", rule.group, rule.least)
    return rule


def redact_secrets(docs: DataFrame, rules: list[Rule] = RULES, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; columns and rows stay.

    Overlapping secrets get one mask. A null text stays null.
    """

    def cut(done: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        piece = F.when(span["start"] >= done["at"], F.concat(gap, F.lit(mask))).otherwise(F.lit(""))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["out"], piece).alias("out"))

    def finish(done: Column) -> Column:
        return F.concat(done["out"], F.substring(F.col("text"), done["at"] + 1, F.length("text")))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.when(F.size("spans") > 0, F.aggregate("spans", start, cut, finish)).otherwise(F.col("row.text"))
    return _with_spans(docs, docs.columns, rules).select(
        *[masked.alias(name) if name == "text" else F.col("row")[name].alias(name) for name in docs.columns]
    )


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, a digest of the general kinds, and all spans."""
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    count = lambda rule: F.size(F.filter("spans", lambda s: s["kind"] == rule.kind)).cast("long")
    return find_secrets(read_documents(spark, tables_dir)).select(
        "doc_id",
        count(ASSIGN).alias("n_assign"),
        count(ACCESS).alias("n_access"),
        count(HEX).alias("n_hex"),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
