"""Operators on single texts against plain Python versions."""

from __future__ import annotations

import base64
import collections
import functools
import itertools
import math
import os
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tierforge.llm import batches, line_rules, packing, pieces, private_data, segmentation, subword_lm, weak_labels
from tierforge.llm.xxh64 import xxh64
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabulary files")


def test_words_and_lines(texts):
    data, bounds = batches.utf8(pa.array(texts))
    words, lines = batches.words(data, bounds), batches.lines(data, bounds)
    assert [w.decode() for w in batches.word_strings(data, words).to_pylist()] == [
        w for t in texts for w in re.findall(WORD, t or "")]
    assert [x.decode() for x in batches.line_strings(data, lines).to_pylist()] == [
        x for t in texts for x in (t or "").split("\n")]


def test_line_rules_count_exactly(docs, texts, none):
    for row in line_rules.clean_lines(docs).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(WORD, text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        times = collections.Counter(windows)
        covered = {k for i, w in enumerate(windows) if times[w] > 1 for k in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines, row.n_symbols) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text)))
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (row.kept and row.base_failed)
    assert line_rules.clean_lines(none).count() == 0


def test_failing_lines_go(spark):
    one = "The river runs past the old stone bridge and on to the sea, where boats wait for wind."
    two = "Most of them have been there since spring. Their owners sit on the wall, talking about the weather."
    text = f"Home | News | Sport | Weather | More\n{one}\nAll rights reserved.\n{two}\n### $$$ *** &&&"
    row = line_rules.clean_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.cleaned == f"{one}\n{two}" and row.kept and row.n_removed_lines == 3


def test_personal_data(spark, none):
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def passes(kind, match):
        digits = re.sub("[^0-9]", "", match)
        luhn = sum(int(d) * (1 + i % 2) // 10 + int(d) * (1 + i % 2) % 10 for i, d in enumerate(digits[::-1])) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(x) < 256 for x in match.split(".")),
                "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    rng = np.random.default_rng(1)
    parts = ["1", "25", "255", "256", ".", ".", "@", "a", "b.c", "-", " ", "+", "(", ")", "é", "\U0001F600", "4111111111111111", "x@y.z", "\n"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 50))) for _ in range(600)] + ["1" * 20000, "a" * 20000, None]
    found = private_data.find_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for row in found.collect():
        expected = sorted((m.start(), k, kind, m.end()) for k, (kind, pattern) in enumerate(kinds.items())
                          for m in re.finditer(pattern, texts[row.doc_id] or "") if passes(kind, m.group()))
        assert [(s.start, s.order, s.kind, s.end) for s in row.spans or [] if s.order < 4] == expected
    assert private_data.redact(none).count() == 0


def test_very_long_texts(spark):
    # Made-up texts: a megabyte of numbers, 100,000 addresses, and neighbours that overlap.
    numbers = " , ".join(str(k * 7919 % 100_000) for k in range(130_000))
    addresses = " ".join(f"é{k} ann{k}@ex.org" for k in range(100_000))
    table = spark.createDataFrame([(1, numbers), (2, addresses)], "doc_id long, text string").repartition(2)
    started = time.monotonic()
    hidden = {r.doc_id: r.text for r in private_data.redact(table).collect()}
    assert time.monotonic() - started < 60
    assert hidden == {1: numbers, 2: " ".join(f"é{k} [EMAIL]" for k in range(100_000))}


def test_added_kinds_and_redaction(spark):
    rows = [(1, "my account DE89 3704 0044 0532 0130 00."), (2, "account DE88 3704 0044 0532 0130 00."),
            (3, "call 555 123-4567 or a@b.cd"), (4, "part 555 123-4567")]
    hidden = {r.doc_id: r.text for r in private_data.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert hidden == {1: "my account [IBAN].", 2: rows[1][1], 3: "call [LOCAL_PHONE] or [EMAIL]", 4: rows[3][1]}


def test_account_numbers_end_where_their_country_says(spark):
    # Published sample numbers, in made-up sentences.
    rows = [(1, "IBAN AT61 1904 3002 3457 3201 BIC GIBAATWW"), (2, "BE68 5390 0754 7034 EUR 500"),
            (3, "ref BE12 3456 AT61 1904 3002 3457 3201 OK"), (4, "é SE4550000000058398257466 A, ES91 2100 0418 4502 0005 1332 2024"),
            (5, "AT61 1904 3002 3457 3202 BIC")]
    hidden = {r.doc_id: r.text for r in private_data.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert hidden == {1: "IBAN [IBAN] BIC GIBAATWW", 2: "[IBAN] EUR 500", 3: "ref BE12 3456 [IBAN] OK",
                      4: "é [IBAN] A, [IBAN] 2024", 5: rows[4][1]}


def test_xxh64():
    data = np.frombuffer(bytes(range(256)), np.uint8)
    sizes = np.arange(0, 200)
    hashes = xxh64(data, np.full(200, 3), 3 + sizes, 42)
    assert hashes.tolist() == [xxhash.xxh64_intdigest(bytes(data[3:3 + n]), 42) for n in sizes]


def test_bucket_boundaries_are_the_best():
    rng = np.random.default_rng(1)
    for _ in range(100):
        lengths = np.sort(rng.choice(20, rng.integers(1, 8), replace=False)) + 1
        counts, buckets = rng.integers(1, 9, len(lengths)), int(rng.integers(1, 5))

        def padding(ends):
            return sum(n * (min(e for e in ends if e >= length) - length) for length, n in zip(lengths, counts))

        least = min(padding(e) for r in range(1, buckets + 1) for e in itertools.combinations(lengths, r) if e[-1] == lengths[-1])
        found = packing.boundaries(lengths, counts, buckets)
        assert len(found) <= buckets and padding(found) == least


def test_batches_hold_every_token_within_budget(spark):
    lengths = [(i, 0, n, 7 * i) for i, n in enumerate([0, 1, 5, 5, 5, 7, 30, 64, 64, 64])] + [(5, 0, 7, 1), (5, 0, 7, 1)]
    table = spark.createDataFrame(lengths, "doc_id long, part long, n_tokens long, order long")
    rows = packing.deal(table, budget=128, buckets=3).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in rows) == sorted((i, n) for i, _, n, _ in lengths)
    batches_ = collections.defaultdict(list)
    for r in rows:
        if r.n_tokens:
            assert r.n_tokens <= r.padded_length
            batches_[r.padded_length, r.batch].append(r.slot)
    for (padded, _), slots in batches_.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * padded <= 128
    assert packing.deal(table.limit(0)).count() == 0


@needs_vocabulary
def test_tokens(texts):
    words = packing.tokenizer(packing.read_ranks(packing.ranks_path()))
    for _ in range(2):
        assert packing.token_ids(pa.array(texts), words).to_pylist() == [words.encode(t or "") for t in texts]
        texts = [*texts, "a\u3000 b", "c"]


@needs_vocabulary
def test_batches_hold_the_texts(spark, texts):
    texts = [*texts, "river stone " * 3000]
    spelled = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, packing.read_ranks(packing.ranks_path()).splitlines())}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = collections.defaultdict(bytes)
    for row in sorted(packing.pack_texts(docs, packing.ranks_path()).collect(), key=lambda r: r.part):
        assert len(row.tokens) == row.n_tokens <= packing.MAX_LENGTH
        found[row.doc_id] += b"".join(map(spelled.get, row.tokens))
    assert {i: text.decode() for i, text in found.items()} == {i: text or "" for i, text in enumerate(texts)}
    assert packing.pack_texts(docs.limit(0), packing.ranks_path()).collect() == []


@needs_vocabulary
def test_segmentations(docs, texts, none):
    encoded = segmentation.encode(docs, pieces.vocabulary_path())
    assert all(r.decoded == (texts[r.doc_id] or "") for r in segmentation.decode(encoded, pieces.vocabulary_path()).collect())
    assert segmentation.encode(none, pieces.vocabulary_path()).count() == 0


@needs_vocabulary
def test_every_document_is_restored(spark, docs, texts, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert segmentation.encoded_documents(spark, str(tmp_path)).where("restored").count() == len(texts)


def test_search_through_equal_letters():
    rng = np.random.default_rng(4)
    text = [b"a", b"aa", b"aaa", b"aaaa", b"b", b"ab"]
    known = pieces.with_scores(text, np.log(rng.dirichlet(np.ones(6))), np.arange(6))
    numbers = {t: i for i, t in enumerate(text)}

    def every(rest):
        return [0.0] if not rest else [known.log_prob[numbers[t]] + score for t in text if rest.startswith(t)
                                       for score in every(rest[len(t):])]

    for _ in range(40):
        word = bytes(rng.choice([97, 97, 97, 98], rng.integers(1, 11)).tolist())
        found = [score for score, _ in segmentation.next_best(word, known, numbers, 4)]
        assert np.allclose(found, sorted(every(word), reverse=True)[:4])
    started = time.monotonic()
    assert len(segmentation.next_best(b"a" * 20_000, known, numbers, 3)) == 3
    assert time.monotonic() - started < 20


def test_n_best_and_marginal_probability():
    text = [b"a", b"b", b"ab", b"ba", b" a", b" ", b"aba"]
    known = pieces.with_scores(text, np.log([0.2, 0.1, 0.2, 0.15, 0.1, 0.05, 0.2]), np.arange(7))
    numbers = {t: i for i, t in enumerate(text)}
    every = []

    def cut(rest, score, path):
        if not rest:
            every.append((score, path))
        for piece, i in numbers.items():
            if rest.startswith(piece):
                cut(rest[len(piece):], score + known.log_prob[i], path + [i])

    cut(b" ababa", 0.0, [])
    every.sort(reverse=True)
    found = segmentation.next_best(b" ababa", known, numbers, 6)
    assert np.allclose([s for s, _ in found], [s for s, _ in every[:6]])
    column = next(pieces.columns(np.frombuffer(b" ababa", np.uint8), np.array([0]), np.array([6]), known))
    assert math.isclose(pieces.forward(column, known.log_prob)[-1, 0], math.log(sum(math.exp(s) for s, _ in every)))


@needs_vocabulary
def test_language_model(docs, texts, none):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    rows = subword_lm.score_texts(docs, held_out, pieces.vocabulary_path()).collect()
    tokens = {i: re.findall(WORD, re.sub("[A-Z]", lambda m: m.group().lower(), t or "")) + ["\n"] for i, t in enumerate(texts)}
    count = collections.Counter(w for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in t)
    n, v = sum(count.values()), len(count)
    assert len(rows) == len(texts)
    known = pieces.load_pieces(pieces.vocabulary_path())
    weight = {text: math.exp(score) for text, score in zip(known.text, known.log_prob)}
    longest = max(map(len, weight))

    @functools.cache
    def all_cuts(word):  # probability of all ways to cut a word; short words only, long ones would underflow
        reach, word = [1.0], b" " + word.encode()
        for end in range(1, len(word) + 1):
            reach.append(sum(reach[k] * weight.get(word[k:end], 0) for k in range(max(end - longest, 0), end)))
        return reach[-1]

    for r in rows:
        if max(map(len, tokens[r.doc_id])) < 50:
            assert math.isclose(r.vocabulary_score, sum(math.log10(all_cuts(w)) for w in tokens[r.doc_id][:-1]), rel_tol=1e-9, abs_tol=1e-12)
        base = sum(math.log10((count[w] + 1) / (n + v + 1)) for w in tokens[r.doc_id])
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.train_tokens == n
        assert (r.n_tokens, r.n_known) == (len(tokens[r.doc_id]), sum(count[w] > 0 for w in tokens[r.doc_id])) and r.score < 0
    assert subword_lm.score_texts(none, held_out, pieces.vocabulary_path()).count() == 0


def test_classifier_finds_bad_texts(spark, none):
    rng = np.random.default_rng(2)
    words = ["river", "stone", "green", "walks", "over", "the", "old", "bridge"]
    good = [" ".join(rng.choice(words, 60)) + ". " + " ".join(rng.choice(words, 20)).capitalize() + "." for _ in range(300)]
    bad = [" ".join(f"{w}{m}" for w, m in zip(rng.choice(words, 60), rng.choice(["***", "###", "$$$"], 60))) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate(good + bad)] + [(1000, None), (1001, "")]
    found = {r.doc_id: r.good for r in weak_labels.classify(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i] for i in range(300)) and not any(found[i] for i in range(300, 360))
    clean = weak_labels.classify(spark.createDataFrame(rows[:300], "doc_id long, text string"))
    assert clean.where("NOT good").count() == 0
    assert weak_labels.classify(none).count() == 0
    unnamed = spark.createDataFrame([(None, t) for t in good + bad], "doc_id long, text string")
    judged = {r.text: r.good for r in weak_labels.classify(unnamed, sample_texts=100).collect()}
    assert all(judged[t] for t in good) and not any(judged[t] for t in bad)
