"""Jobs over stored tables and the stages of the corpus pipeline, over small made-up rows."""

from __future__ import annotations

import re
from hashlib import sha256

import pytest

import corpus_pipeline
from repopulse.llm import decontaminate, line_rules, secret_scan
from tests.llm.test_operators import BENCHMARK, TEXTS, WORD, _by_id, _known, _labelled

FIRST_LABELLED = 1000


@pytest.fixture(scope="module")
def labelled():
    """Made-up texts, half of them toxic by made-up words."""
    return [(FIRST_LABELLED + i, row.text, row.label) for i, row in enumerate(_labelled("zorkiq").itertuples())]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory, labelled):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, "en", f"s{(i or 0) % 2}", len(text or "")) for i, text in [*TEXTS, *(row[:2] for row in labelled)]]
    documents = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
    spark.createDataFrame(rows, documents).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(BENCHMARK, "item_id BIGINT, text STRING").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, 1 - label, label) for i, _, label in labelled]
    spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet")


def _digest(parts) -> str:
    return sha256(",".join(parts).encode()).hexdigest()


def test_digests_of_secrets(spark, tables):
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = _by_id(secret_scan.secret_spans(spark, tables))
    for i, text in _known().items():
        kinds = [
            [("assign", m) for m in assign.finditer(text) if len(m[2]) >= 6],
            [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
            [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
        ]
        # Sorting is stable, so kinds keep their order where spans start together.
        spans = sorted((span for kind in kinds for span in kind), key=lambda span: span[1].start())
        assert (found[i].n_assign, found[i].n_access, found[i].n_hex) == tuple(map(len, kinds))
        assert found[i].base_sha256 == _digest(f"{kind}:{m.start()}:{m.end()}" for kind, m in spans)


def test_items_found_in_documents(spark, tables):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words_of = lambda text: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found, most = _by_id(decontaminate.benchmark_contamination(spark, tables)), 0
    for i, text in _known().items():
        words, items = words_of(text), set()
        for item, passage in BENCHMARK:
            sought = words_of(passage)
            size = min(10, len(sought))
            windows = {tuple(sought[k : k + size]) for k in range(len(sought) - size + 1)} if sought else set()
            if item is not None and any(tuple(words[k : k + size]) in windows for k in range(len(words) - size + 1)):
                items.add(str(item))
        assert (found[i].n_items, found[i].items_sha256) == (len(items), _digest(sorted(items)))
        assert found[i].contaminated == (found[i].n_hit > 0)
        most = max(most, len(items))
    assert most


def test_repeated_lines_and_base_verdict(spark, tables):
    found = _by_id(line_rules.quality_rules(spark, tables))
    for i, text in _known().items():
        lines = [line for line in text.split("\n") if WORD.search(line)]
        row = found[i]
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        assert not (row.base_failed and row.kept)


def test_toxic_documents_leave_the_pipeline(spark, tables, docs, labelled):
    kept = corpus_pipeline.drop_toxic(spark, docs, tables)
    assert kept.columns == docs.columns
    ids = {row.doc_id for row in kept.collect()}
    toxic, clean = ({i for i, _, label in labelled if label == wanted} for wanted in (1, 0))
    assert len(toxic & ids) <= 0.1 * len(toxic) and len(clean & ids) >= 0.95 * len(clean)


def test_other_stages_keep_what_is_clean(spark, tables, docs, labelled):
    clean = {i for i, _, _ in labelled}
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated):
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns
        assert clean <= {row.doc_id for row in kept.collect()} and kept.count() < docs.count()
    masked = corpus_pipeline.mask_secrets(spark, docs, tables)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    rows = masked.collect()
    assert all(row.n_chars == (None if row.text is None else len(row.text)) for row in rows)
    assert {row.doc_id: row.text for row in rows if row.doc_id in clean} == {i: text for i, text, _ in labelled}
