"""Infilling, the token store and the comparison of sources against brute force, over small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
import struct
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from repopulse.llm import infilling, source_terms, token_store
from repopulse.llm.vocabulary import tokenizer_file
from tests.llm.test_operators import SCHEMA, TEXTS


@pytest.fixture(scope="module")
def docs(spark):
    marked = [(500, "a <P> b"), (501, "x<"), (502, "P>y"), (503, "tab\t two  spaces \n\n it's, don't!\x00 end \n")]
    return spark.createDataFrame([(i, text, "s", 1, "x", None, "y") for i, text in TEXTS + marked], SCHEMA)


def _rearranged(doc_id, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[at : at + 8], 16) for at in (0, 8, 16, 24))
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling(docs):
    found = infilling.fill_in_middle(docs).withColumn("back", infilling.restored(infilling.F.col("output"), infilling.F.col("form")))
    texts = Counter((row.doc_id, row.text or "") for row in docs.collect())
    rows = found.collect()
    assert Counter((row.doc_id, row.back) for row in rows) == texts
    for row in rows:
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == _rearranged(row.doc_id, row.back)
    assert {row.form for row in rows} == {"plain", "psm", "spm"}


def test_every_rank_of_the_skip_list():
    text = "".join(random.Random(4).choices(["a", "Bc", "é", " ", "漢", "😀"], k=700))
    lanes, units = infilling.UnitLanes(text), re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    assert [lanes.code_points(rank) for rank in range(len(units) + 1)] == [len("".join(units[:n])) for n in range(len(units) + 1)]


@pytest.mark.parametrize("block_bytes", [token_store.BLOCK_BYTES, 1_000])
def test_token_store_gives_back_the_ids(docs, spark, tmp_path, monkeypatch, block_bytes):
    monkeypatch.setattr(token_store, "BLOCK_BYTES", block_bytes)
    path = tokenizer_file(token_store.TOKENIZER)
    token_store.write_tokens(docs, path, str(tmp_path / "store"))
    tokenizer, before = Tokenizer.from_file(path), 0
    expected = Counter((row.doc_id, tuple([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0])) for row in docs.collect())
    rows = sorted(token_store.read_tokens(spark, str(tmp_path / "store")).collect(), key=lambda row: row.start)
    assert Counter((row.doc_id, struct.unpack(f"<{row.n_tokens}I", row.ids)) for row in rows) == expected
    for row in rows:
        assert row.start == before
        before += row.n_tokens
    ids = [row.doc_id for row in rows]
    assert ids == sorted(ids, key=lambda doc_id: (doc_id is not None, doc_id))
    few = token_store.read_tokens(spark, str(tmp_path / "store"), [3, 12, 9999]).collect()
    assert sorted(row.start for row in few) == [row.start for row in rows if row.doc_id in (3, 12)]


def _audit(rows, least, top):
    """The audit in plain Python: every term of every source, one pair at a time."""
    documents, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang].add(source)
        documents[lang].update(set(terms))
        counts[lang, source].update(terms)
        counts[lang].update(terms)
    found = set()
    for lang, sources in groups.items():
        kept = [term for term, n in documents[lang].items() if n >= least]
        totals = {key: sum(counts[key][term] for term in kept) for key in [lang, *((lang, s) for s in sources)]}
        p = lambda key, term: 1 + 10**9 * (counts[key][term] + 2) // (totals[key] + 2 * len(kept))
        far = lambda a, b: (a - b) ** 2 // (a + b)
        for source in sources:
            me = lang, source
            pairs = [(-sum(far(p(me, t), p((lang, s), t)) for t in kept), s.encode()) for s in sources - {source}]
            terms = [(-far(p(me, t), p(lang, t)), t.encode()) for t in kept if counts[me][t] and p(me, t) > p(lang, t)]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(*me, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return found


@pytest.mark.parametrize("digest_bits, block_terms", [(64, source_terms.BLOCK_TERMS), (4, 7)])
def test_sources_are_compared_exactly(spark, digest_bits, block_terms):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcéß漢", k=3)) for _ in range(60)]
    prose = lambda start: " ".join(rng.choice(words[start:]).capitalize() for _ in range(rng.randint(1, 40)))
    rows = [("en", f"s{i % 4}", prose(i % 4 * 10)) for i in range(60)]
    rows += [("de", None, prose(0)), (None, "s1", "a"), ("en", "empty", None), ("en", "blank", "1 2 3"), ("de", "s1", ""), *[("fr", "one", "un")] * 10]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "lang STRING, source STRING, text STRING, term STRING, count INT")
    found = [tuple(row) for row in source_terms.audit_sources(docs, 5, 3, digest_bits, block_terms).collect()]
    assert len(found) == len(set(found)) and set(found) == _audit(rows, 5, 3)


def test_large_counts_stay_exact(spark):
    for part, whole in [(7 * 10**12, 9 * 10**15), (1, 3), (5, 5), (10**15 + 1, 10**15 + 3)]:
        row = spark.range(1).select(source_terms.billionths(source_terms.F.lit(part), source_terms.F.lit(whole)).alias("p")).first()
        assert row.p == 1 + 10**9 * part // whole


def test_empty_tables(docs, spark, tmp_path):
    none = docs.limit(0)
    token_store.write_tokens(none, tokenizer_file(token_store.TOKENIZER), str(tmp_path / "store"))
    assert token_store.read_tokens(spark, str(tmp_path / "store")).count() == 0
    assert infilling.fill_in_middle(none).count() == 0
    assert source_terms.audit_sources(none.withColumn("lang", source_terms.F.lit("en"))).count() == 0
