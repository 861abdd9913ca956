"""Text operators against brute-force versions, over small made-up rows with odd ones among them."""

from __future__ import annotations

import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from repopulse.llm import (
    decontaminate,
    line_rules,
    maximal_repeats,
    near_duplicates,
    packing,
    quality_neighbours,
    repeated_passages,
    secret_scan,
    token_counts,
    toxicity,
)
from repopulse.llm.trigrams import required_trigrams
from repopulse.llm.vocabulary import load, tokenizer_file

# "row", "spans", "text_key" and "kinds" clash with names that operators use inside.
SCHEMA = "doc_id BIGINT, text STRING, source STRING, row INT, spans STRING, text_key STRING, kinds STRING"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents: copies, near copies, shared passages, repeats, and odd ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéßñ", k=rng.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, base = prose(70), prose(200)
    texts = [prose(rng.randint(5, 150)) for _ in range(12)]
    texts += [base, base, base.replace(" ", "\n", 3), base + " tail", prose(30) + " " + passage, passage + ". " + prose(40)]
    # Made-up credentials.
    texts += ['É password = "hunter2hunter2" token:abc AKIA' + "Q" * 16, "0123456789abcdef" * 2 + " API_KEY=token:secret=abcdef"]
    texts += ["", None, "   \n\t ", "the " * 400, "a b <|endoftext|>  c\n\n d ", "İ ǅ ﬁ ́x 漢字 😀", "x" * 5000, prose(3000)]
    return [*enumerate(texts), (None, base), (None, None), (3, texts[3])]


TEXTS = _texts()
BENCHMARK = [(1, " ".join(WORD.findall(TEXTS[12][1])[20:45]).upper()), (2, "İ ǅ"), (3, None), (4, ""), (None, "no such words here")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, f"s{(i or 0) % 2}", 1, "x", None, "y") for i, text in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK, "item_id BIGINT, text STRING")


def _by_id(df):
    return {row.doc_id: row for row in df.collect() if row.doc_id is not None}


def _known():
    return {i: text or "" for i, text in TEXTS if i is not None}


def test_trigrams_of_patterns():
    assert required_trigrams("[0-9a-f]+") == []
    assert required_trigrams("AKIA[A-Z]+") == [[{"aki", "kia"}]]
    assert {frozenset({"abc"}), frozenset({"abd"})} == set(required_trigrams("ab(?:c|d)x*")[0])


def test_secrets(docs):
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = _by_id(secret_scan.find_secrets(docs, secret_scan.BASE_RULES))
    for i, text in _known().items():
        spans = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [tuple(span) for span in found[i].spans] == sorted(spans)
    masked = secret_scan.redact_secrets(docs)
    assert masked.columns == docs.columns and masked.count() == len(TEXTS)
    assert "hunter2" not in "".join(row.text or "" for row in masked.collect())


def test_secrets_with_text_ids_and_in_great_number(spark):
    # Made-up credentials, 20,000 of them in one text.
    many = " ".join(f"token={i:08d}" for i in range(20_000))
    rows = spark.createDataFrame([("abc", many), ("def", "é password: abcdefgh")], "doc_id STRING, text STRING")
    found = {row.doc_id: [(span.start, span.end) for span in row.spans] for row in secret_scan.find_secrets(rows).collect()}
    assert found == {"abc": [(i * 15, i * 15 + 14) for i in range(20_000)], "def": [(2, 20)]}


def test_decontamination(docs, benchmark):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    windows = set()
    for _, text in BENCHMARK:
        words = word.findall(lower(text))
        windows |= {tuple(words[i : i + 10]) for i in range(max(1, len(words) - 9))} if words else set()
    found, hit_ids = _by_id(decontaminate.find_contamination(docs, benchmark)), set()
    for i, text in _known().items():
        words = word.findall(lower(text))
        hit = {
            k for n in {len(w) for w in windows} for at in range(len(words) - n + 1)
            if tuple(words[at : at + n]) in windows for k in range(at, at + n)
        }
        assert {k for span in found[i].spans for k in range(span.start, span.end)} == hit
        hit_ids |= {i} if hit else set()
    kept = decontaminate.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and hit_ids and not hit_ids & {row.doc_id for row in kept.collect()}
    cleaned = decontaminate.remove_passages(docs, benchmark)
    assert cleaned.count() == len(TEXTS)
    assert not any(row.spans for row in decontaminate.find_contamination(cleaned, benchmark).collect())


def test_near_duplicates(docs):
    found, prints = _by_id(near_duplicates.near_duplicate_groups(docs)), {}
    for i, text in _known().items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        hashes = [xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert found[i].fingerprint % (1 << 64) == prints[i]
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: row.component_id for i, row in found.items()} == group
    kept = near_duplicates.keep_one_per_group(docs)
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(group.values())) and kept.columns == docs.columns


def test_one_row_per_group_of_near_duplicates(spark):
    # Made-up texts; rows repeat ids and texts, and some have no id.
    one, two, three = ("".join(word * 12) for word in ("alpha beta gamma ", "delta epsilon zeta ", "eta theta iota "))
    rows = [(1, one), (1, one), (2, one), (None, one), (None, two), (None, two), (None, two + " "), (3, three), (3, "other words here")]
    kept = near_duplicates.keep_one_per_group(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"))
    assert sorted((row.doc_id or 0, row.text.strip()) for row in kept.collect()) == [
        (0, two.strip()), (1, one.strip()), (3, three.strip()), (3, "other words here")
    ]


def test_repeated_passages(docs):
    found, seen = _by_id(repeated_passages.remove_repeated_passages(docs)), {}
    for i, text in sorted(_known().items()):
        words, gone = WORD.findall(text), set()
        for at in range(len(words) - 49):
            if seen.setdefault(tuple(words[at : at + 50]), i) < i:
                gone |= set(range(at, at + 50))
        assert (found[i].n_removed, found[i].kept) == (len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert any(row.n_removed for row in found.values())


@pytest.mark.parametrize("crowd", [maximal_repeats.CROWD, 2, 1])
def test_repeated_strings(docs, crowd):
    found, seen = _by_id(maximal_repeats.remove_repeated_strings(docs, crowd=crowd)), set()
    for i, text in sorted(_known().items()):
        data, gone = text.encode(), set()
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone |= set(range(at, at + 100))
            seen.add(data[at : at + 100])
        assert found[i].kept == bytes(b for k, b in enumerate(data) if k not in gone), i
        assert found[i].n_spans == len([k for k in gone if k - 1 not in gone])


def test_few_rows_for_varied_quotes_of_a_passage(spark):
    """Texts around a shared passage are not taken apart into all their windows where they share none."""
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choices("abcdefgh", k=n)).encode()
    passage = letters(90)
    rows = [(i, 0, 136, letters(23) + passage + letters(23)) for i in range(300)]
    texts = spark.createDataFrame(rows, "doc_id BIGINT, start INT, end INT, text BINARY")
    finer = maximal_repeats.split_texts(texts, maximal_repeats.LEAST, maximal_repeats.LONG_SEEDS[-1]).collect()
    assert len(finer) < 37 * len(rows) / 4
    # Together the parts hold every window once.
    windows = [(row.doc_id, at) for row in finer for at in range(row.start, row.end - 99)]
    assert sorted(windows) == [(i, at) for i in range(300) for at in range(37)]
    assert all(row.text == rows[row.doc_id][3][row.start : row.end] for row in finer)


def test_documents_are_cut_at_their_anchors_once(docs, monkeypatch):
    calls, parts = [], maximal_repeats.anchored_parts
    monkeypatch.setattr(maximal_repeats, "anchored_parts", lambda *given: calls.append(given) or parts(*given))
    maximal_repeats.repeated_spans(docs, maximal_repeats.LEAST, maximal_repeats.CROWD)
    assert len(calls) == 1


def test_texts_of_many_documents_share_a_batch():
    part = pa.struct({"anchor": pa.int64(), "start": pa.int32(), "end": pa.int32(), "crowded": pa.bool_()})
    wanted = pa.array([[(7, i, i + 100, i == 3)] for i in range(40)], pa.list_(part))
    texts = [bytes(range(i, i + 100)) * 2 for i in range(40)]
    documents = pa.RecordBatch.from_pydict({"doc_id": [None, *range(1, 40)], "text": texts, "wanted": wanted})
    (batch,) = maximal_repeats.wanted_texts(documents, maximal_repeats.LEAST)
    rows = batch.to_pylist()
    assert [(row["doc_id"], row["start"], row["text"], row["finer"]) for row in rows] == [
        (i or None, i, texts[i][i : i + 100], i == 3) for i in range(40)
    ]


def test_texts_alike_only_around_their_anchor_get_no_suffixes():
    rng = random.Random(4)
    letters = lambda n: "".join(rng.choices("abcdefgh", k=n)).encode()
    middle, left, right = letters(30), letters(75), letters(75)
    alike = [letters(75) + middle + letters(75) for _ in range(5)]
    sharing = [left + middle + letters(75), left + middle + letters(75), letters(75) + middle + right, letters(75) + middle + right]
    assert maximal_repeats.sharing_texts(alike + sharing, maximal_repeats.LEAST) == sharing


def test_token_counts_and_packing_follow_the_tokenizers(docs):
    counter, packer = (Tokenizer.from_file(tokenizer_file(m.TOKENIZER)) for m in (token_counts, packing))
    counts = _by_id(token_counts.count_tokens(docs, tokenizer_file(token_counts.TOKENIZER)))
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for row in packing.packed_pieces(docs, tokenizer_file(packing.TOKENIZER)).collect():
        pieces[row.doc_id][row.start] = row
        sequences[row.sequence_id].append((row.offset, row.length))
    for i, text in _known().items():
        assert counts[i].n_tokens == len(counter.encode(text, add_special_tokens=False).ids), i
        ids, at = [*packer.encode(text, add_special_tokens=False).ids, 2], 0
        while at < len(ids):
            piece = pieces[i][at]
            assert piece.ids_crc32 == zlib.crc32(struct.pack(f"<{piece.length}I", *ids[at : at + piece.length]))
            at += piece.length
        assert at == len(ids) == piece.doc_tokens
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= packing.CAPACITY


def test_ids_of_new_words(monkeypatch):
    path = tokenizer_file(packing.TOKENIZER)
    packer, words = Tokenizer.from_file(path), packing.WordIds(load(path))
    ids = lambda word: struct.pack(f"<{len(found := packer.encode(word, add_special_tokens=False).ids)}I", *found)
    for word in "don't. abc'. x.'s A'S! a× É, ẞ. İ. ﬁ. ª. a1. a_b x<|endoftext|> <| ... 漢字.".split():
        assert words[word.encode()] == ids(word), word
    # Letters with signs after them are encoded without the general way of splitting.
    monkeypatch.setattr(words.vocabulary, "pre_tokens", None)
    for word in "Zebrafinkish naïvetéen... ÀÉßÿ".split():
        assert words[word.encode()] == ids(word), word


def test_pipeline_packs_token_ids(docs, spark):
    packer, found = Tokenizer.from_file(tokenizer_file(packing.TOKENIZER)), defaultdict(dict)
    for row in corpus_pipeline.pack_sequences(spark, docs, "").collect():
        assert row.ids_crc32 == zlib.crc32(row.ids)
        found[row.doc_id][row.start] = struct.unpack(f"<{row.length}I", row.ids)
    for i, text in _known().items():
        ids, at = [*packer.encode(text, add_special_tokens=False).ids, 2], 0
        while at < len(ids):
            assert list(found[i][at]) == ids[at : at + len(found[i][at])]
            at += len(found[i][at])


def test_line_rules(docs, spark):
    for i, row in _by_id(line_rules.apply_quality_rules(docs)).items():
        words, text = WORD.findall(_known()[i]), _known()[i]
        counts = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {n for k in range(len(words) - 4) if counts[tuple(words[k : k + 5])] > 1 for n in range(k, k + 5)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
    # Made-up pages: a notice on every page, and pages with little else.
    notice = "all rights of this page are reserved by its host for ever and a day"
    rng = random.Random(2)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(40))
    pages = [(i, f"{notice}\n" + ("menu" if i % 10 == 0 else prose()), "h") for i in range(60)]
    kept = _by_id(line_rules.apply_quality_rules(spark.createDataFrame(pages, "doc_id BIGINT, text STRING, source STRING")))
    assert {i for i, row in kept.items() if not row.kept} == set(range(0, 60, 10))
    assert {i: row.text for i, row in kept.items()} == {i: text.split("\n")[1] if i % 10 else None for i, text, _ in pages}


def test_boilerplate_does_not_depend_on_host_size(spark):
    # Made-up pages: a notice on 15 of them, three with little else, and a host's many pages without it.
    notice = "all rights of this page are reserved by its host for ever and a day"
    rng = random.Random(3)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(40))
    pages = [(i, f"{notice}\n" + (f"menu {'abc'[i]}" if i < 3 else prose()), "h") for i in range(15)]
    pages += [(i, prose(), "h") for i in range(15, 150)]
    for host in (pages[:15], pages):
        rows = line_rules.apply_quality_rules(spark.createDataFrame(host, "doc_id BIGINT, text STRING, source STRING"))
        assert {row.doc_id for row in rows.collect() if not row.kept} == {0, 1, 2}


def _labelled(bad: str) -> pd.DataFrame:
    """Made-up texts; those with label 1 hold words that start with ``bad``."""
    rng = random.Random(3)
    prose = lambda: ["".join(rng.choices("abcdefgh", k=5)) for _ in range(40)]
    rows = [(" ".join(prose()), 0) for _ in range(150)]
    rows += [(" ".join([*prose(), *(bad + rng.choice("abcdefgh") * 2 for _ in range(4)), *prose()]), 1) for _ in range(150)]
    return pd.DataFrame(rows, columns=["text", "label"])


def test_toxicity_generalises_to_unseen_spellings(docs, spark):
    model = toxicity.train(_labelled("zorkiq"))
    rows = [(1, "abcde fghab cdefg zorkiqyy zorkiqzz habcd efgha", None), (2, "abcde fghab cdefg habcd efgha bcdef", None)]
    new = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING")
    assert [row.doc_id for row in toxicity.remove_toxic(new, model).collect()] == [2]
    scores = [row.score for row in toxicity.score_toxicity(docs, model, ["doc_id"]).collect()]
    assert len(scores) == len(TEXTS) and all(0 <= score <= 1 for score in scores)


def test_toxicity_does_not_depend_on_words_before():
    model = toxicity.train(_labelled("zorkiq"))
    known, clean = toxicity.WordWeights(model.weights), ["abcde", "fghab", "cdefg", "habcd", "efgha"]
    scores = {
        round(toxicity.top_passage(" ".join([*clean[:n], "zorkiqyy", "zorkiqzz", *clean[n:]]), known, model.bias), 6)
        for n in range(len(clean) + 1)
    }
    assert len(scores) == 1


def test_toxicity_reads_long_words_to_their_end():
    for length in (61, 62, 63, 64, 120, 121, 1000):
        word = "".join(random.Random(length).choices("漢字仮名交じり文", k=length))
        parts = {gram for part in toxicity.words_of(word) for gram in toxicity.subwords(part)}
        assert parts >= set(toxicity.subwords(word))
    model = toxicity.train(_labelled("zorkiq"))
    score = lambda text: toxicity.top_passage(text, toxicity.WordWeights(model.weights), model.bias)
    assert score("abcde_" * 20 + "zorkiqyy_" * 20) > score("abcde_" * 40) + 1


def test_quality_votes(docs):
    sample = _labelled("#$%")
    model = quality_neighbours.fit(sample[::2])
    held_out = quality_neighbours.fit(sample[:0]), sample[1::2]
    terms = [quality_neighbours.term_weights(text.encode()) for text in held_out[1].text]
    predicted = model.scores(pd.DataFrame(terms).to_numpy()) >= 0.5
    assert (predicted == (held_out[1].label == 1)).mean() > 0.95
    scores = [row.score for row in quality_neighbours.score_quality(docs, model).collect()]
    assert len(scores) == len(TEXTS) and all(0 <= score <= 1 for score in scores)


def test_empty_tables(docs, benchmark):
    none, path = docs.limit(0), tokenizer_file(packing.TOKENIZER)
    results = [
        secret_scan.find_secrets(none), secret_scan.redact_secrets(none), decontaminate.find_contamination(none, benchmark),
        near_duplicates.near_duplicate_groups(none), near_duplicates.keep_one_per_group(none),
        repeated_passages.remove_repeated_passages(none), maximal_repeats.remove_repeated_strings(none),
        token_counts.count_tokens(none, path), packing.pack(none, path), line_rules.apply_quality_rules(none),
        toxicity.remove_toxic(none, toxicity.train(pd.DataFrame({"text": [], "label": []}))),
        quality_neighbours.score_quality(none, quality_neighbours.fit(pd.DataFrame({"text": [], "label": []}))),
    ]
    assert [df.count() for df in results] == [0] * len(results)
    assert decontaminate.remove_contaminated(docs, benchmark.limit(0)).count() == len(TEXTS)
