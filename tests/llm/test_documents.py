"""Corpus operators against brute force on small made-up documents, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playmart.llm import attention, bpe, language, lm_scoring, mixing, quality, repeated_text, secret_scan, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, fingerprint string, row long"


def documents(spark, texts, langs=None, sources=None):
    """Made-up documents; the last three columns are there to clash with names that operators use."""
    rows = [(i, t, (langs or ["en"] * len(texts))[i], (sources or ["a", "b", None])[i % 3] if not sources else sources[i], len(t or ""), "x", "y", 1)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(5)
    words = ["".join(rnd.choice(["an", "the", "or", "ti", "é", "na"]) for _ in range(rnd.randint(1, 4))) for _ in range(300)]
    made = [" ".join(rnd.choices(words, k=rnd.randint(5, 120))) for _ in range(60)]
    passage = " ".join(rnd.choices(words, k=70))
    odd = [None, "", " \t\n", "a", made[0], made[0], made[1] + " more", passage + made[2], made[3] + passage, "ab" * 300, "word " * 400, " ".join(rnd.choices(words, k=9000))]
    return odd + made


def test_bpe_equals_the_library_and_decodes(spark, texts):
    from tokenizers import Tokenizer

    path = bpe.vocabulary_path()
    library = Tokenizer.from_file(path)
    rows = [*texts, "It's ΑΣ\x1c Σ x<|endoftext|>Y é 漢字🎉 ½٣", "Q" * 500]
    got = {r.doc_id: r for r in bpe.encode_documents(documents(spark, rows), path).collect()}
    for i, text in enumerate(rows):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].token_ids == ids and got[i].decoded == library.decode(ids, skip_special_tokens=False)
    digest = bpe.token_digests(bpe.encode_documents(documents(spark, ["a b", None]), path)).orderBy("doc_id").collect()
    ids = library.encode("a b").ids
    assert digest[0].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert (digest[1].n_tokens, digest[1].ids_sha256) == (0, hashlib.sha256(b"").hexdigest())


def test_the_pipeline_decodes_what_it_encodes(spark):
    row = corpus_pipeline.encode_texts(spark, documents(spark, ["Two words"]), "").first()
    assert row.token_ids and row.decoded.replace("</w>", "").replace(" ", "") == "twowords"


def components(values, near):
    group = list(range(len(values)))
    for _ in values:
        new = [min(group[j] for j in range(len(values)) if j == i or near(values[i], values[j])) for i in range(len(values))]
        if new == group:
            break
        group = new
    return group


@pytest.mark.parametrize("small_bucket", [32, 1])
def test_simhash_groups_equal_all_pairs(spark, texts, monkeypatch, small_bucket):
    monkeypatch.setattr(simhash, "SMALL_BUCKET", small_bucket)
    rows = simhash.near_copies(documents(spark, texts)).orderBy("doc_id").collect()
    prints = [int(r.fingerprint, 16) for r in rows]
    assert [r.component_id for r in rows] == components(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    assert prints[:3] == [0, 0, 0]
    docs = documents(spark, texts)
    kept = simhash.keep_first_copies(docs, simhash.near_copies(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in rows})


def test_bit_sliced_search_finds_every_close_value():
    rnd = np.random.default_rng(1)
    centre = rnd.integers(0, 1 << 63, 1, np.uint64)
    values = np.unique(centre ^ (np.uint64(1) << rnd.integers(0, 64, 300).astype(np.uint64)) ^ (np.uint64(1) << rnd.integers(0, 64, 300).astype(np.uint64)))
    for radius in (0, 1, 2, 3, 4):
        near = simhash.marks(simhash.near_lanes(simhash.bit_planes(values), simhash.bit_planes(np.repeat(values[:1], len(values)))[:, None], radius), len(values))
        assert (near[0] == (np.bitwise_count(values ^ values[0]) <= radius)).all()


def test_secrets_are_found_judged_and_removed(spark):
    # Made-up credentials: one that three owners copy, one that a single owner holds, and a bare key.
    copied, own, bare = "password = 'examplevalue12'", "AKIA" + "Q7" * 9, "Zk3" * 10
    rows = [f"x {copied}", f"é {copied} y", copied, f"{own} and token: token: abcdefghijklmno", f"see {bare}.", None, "", "clean text", "f" * 20]
    docs = documents(spark, rows, sources=["a", "b", "c", "a", "a", "a", "a", "a", None])
    scanned = secret_scan.scan(docs)
    got = {r.doc_id: r for r in secret_scan.span_report(scanned).collect()}
    assert got[1].spans == "assign:2:28" and got[1].n_copied_examples == 1
    assert got[3].spans.startswith("access:0:22") and got[3].n_assign == 0 and got[3].n_copied_examples == 0
    assert got[4].spans == "bare:4:34" and got[4].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[5].spans == got[6].spans == got[7].spans == "" and got[8].n_hex == 1
    clean = {r.doc_id: r for r in secret_scan.redact(docs, scanned).collect()}
    assert clean[1].text == f"é {secret_scan.MARK}' y" and clean[1].n_chars == len(clean[1].text)
    assert clean[5].text is None and clean[7].text == "clean text" and len(clean) == len(rows)


def test_a_token_in_many_repositories_of_one_owner_is_an_example(spark):
    # Made-up keys: one that a single owner's documents copy, one that two of them hold.
    example, live = "Zk3" * 10, "Qx7" * 10
    docs = documents(spark, [f"see {example}"] * 12 + [f"see {live}"] * 2, sources=["a"] * 14)
    got = {r.doc_id: r.secrets for r in secret_scan.scan(docs).collect()}
    assert all(got[i] == [] for i in range(12))
    assert [(s.owners, s.repositories) for i in (12, 13) for s in got[i]] == [(1, 2)] * 2


def test_quality_counts_and_outliers(spark, texts):
    noisy = " ".join(f"{w}***%%%" for w in "abcdefghijklmnopqrst")
    rows = [*texts, "l one\nl one\n \n \nl one"] + [" ".join(f"w{(i * j) % 997}" for j in range(1, 60 + i % 40)) for i in range(1, 201)] + [noisy]
    got = {r.doc_id: r for r in quality.judge(documents(spark, rows, sources=["a"] * len(rows))).collect()}
    assert len(got) == len(rows)
    for i, text in enumerate(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if runs[tuple(words[k : k + 5])] > 1 for j in range(5)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert got[i].base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert got[len(texts)].n_dup_lines == 2
    assert not got[len(rows) - 1].kept and all(got[i].kept for i in range(len(texts) + 1, len(rows) - 1))


def test_a_symbol_at_every_word_is_an_outlier(spark):
    plain = [" ".join(f"w{(i * j) % 997}" for j in range(1, 60 + i % 40)) for i in range(1, 201)]
    # Deliberately corrupted for the test.
    noisy = " ".join(f"{w}#" for w in plain[7].split())
    kept = {r.doc_id: r.kept for r in quality.judge(documents(spark, [*plain, noisy], sources=["a"] * 201)).collect()}
    assert not kept.pop(200) and all(kept.values())


def test_texts_of_small_sources_are_judged_too(spark):
    plain = [" ".join(f"w{(i * j) % 997}" for j in range(1, 60 + i % 40)) for i in range(1, 101)]
    # Deliberately corrupted for the test: one in a small source of a large language, one in a small language, one with neither.
    noisy = [" ".join(f"{w}#" for w in text.split()) for text in plain[:3]]
    langs, sources = ["en"] * 100 + ["en", "fr", None], [f"s{i % 10}" for i in range(100)] + ["t", "s1", None]
    rows = quality.judge(documents(spark, [*plain, *noisy], langs, sources)).collect()
    assert len(rows) == 103 and all(r.distance is not None for r in rows)
    assert {r.doc_id for r in rows if not r.kept} == {100, 101, 102}


def test_mix_reaches_its_targets_and_repeats(spark, texts):
    docs = documents(spark, texts * 4, sources=[["a", "b", "é", None][i % 4] for i in range(4 * len(texts))])
    plan = mixing.mix_plan(docs)
    rows = plan.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_plan(docs.repartition(7)).collect()))
    assert sum({(r.source_size, r.target): r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert all(r.taken <= 2 * r.size and r.target <= 2 * r.source_size for r in rows)
    longest = max(r.size for r in rows)
    for target in {r.target for r in rows}:
        assert abs(sum(r.taken for r in rows if r.target == target) - target) <= longest
    mixed = mixing.mix(docs, plan)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)


def test_language_of_unseen_documents(spark):
    rnd = random.Random(2)
    parts = {"xa": ["tion", "ing", "the"], "xb": ["eau", "oux", "é"], "xc": ["ung", "sch", "ß"]}
    langs = [rnd.choice(sorted(parts)) for _ in range(400)]
    made = [" ".join("".join(rnd.choices(parts[lang], k=3)) for _ in range(rnd.randint(5, 200))) for lang in langs]
    docs = documents(spark, [*made, None, "", "123 !"], langs=[*langs, "xa", None, "xb"])
    got = {r.doc_id: r for r in language.identify_held_out(docs).collect()}
    held = [i for i in range(400) if got[i].held_out]
    assert 80 < len(held) < 190
    assert np.mean([got[i].lang_pred == langs[i] for i in held]) > 0.97
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in (400, 401, 402))
    kept = language.keep_recognised(docs, language.learn(docs))
    assert kept.columns == docs.columns and kept.count() == 400


def test_texts_in_a_language_that_was_never_learned_are_dropped(spark):
    rnd = random.Random(3)
    parts = {"xa": ["tion", "ing", "the"], "xb": ["eau", "oux", "ille"], "xc": ["ung", "sch", "kei"]}
    langs = ["xa", "xb", "xc"] * 100
    docs = documents(spark, [" ".join("".join(rnd.choices(parts[lang], k=3)) for _ in range(rnd.randint(30, 200))) for lang in langs], langs=langs)
    kept = language.keep_recognised(docs, language.learn(docs.where("lang != 'xc'")))
    assert {r.lang: r["count"] for r in kept.groupBy("lang").count().collect()} == {"xa": 100, "xb": 100}


def test_scores_follow_word_counts_and_the_model_is_a_distribution(spark, texts):
    rows = {r.doc_id: r for r in lm_scoring.score(documents(spark, texts), bpe.vocabulary_path()).collect()}
    words = {i: (t or "").encode().lower().split() for i, t in enumerate(texts)}
    counts = Counter(w for i in words if not rows[i].held_out for w in words[i])
    ends = sum(not r.held_out for r in rows.values())
    total = sum(counts.values()) + ends
    part = total + 0.5 * (len(counts) + 2)
    for i, line in words.items():
        assert rows[i].base_score == pytest.approx(sum(np.log10((counts[w] + 0.5) / part) for w in line) + np.log10((ends + 0.5) / part))
        assert (rows[i].n_tokens, rows[i].n_known) == (len(line) + 1, sum(w in counts for w in line) + 1)
        assert rows[i].score < 0


def small_model(ids=40, windows=2000):
    """A model of made-up texts in which every id is followed by one of two, which depend on the text's first id."""
    rnd = np.random.default_rng(0)
    half = (ids - 1) // 2
    def text(n):
        kind, line = rnd.integers(2), [rnd.integers(half)]
        for _ in range(n - 1):
            line.append((line[-1] * 3 + rnd.integers(1, 3)) % half)
        return np.array(line) + kind * half
    made = np.array([np.r_[ids - 1, text(attention.CONTEXT)] for _ in range(windows)])
    tree, odds = attention.build_tree(np.bincount(made.ravel(), minlength=ids))
    return attention.train(attention.new_weights(odds), tree, made, epochs=3), tree, text


def test_the_model_is_a_distribution_and_learns_what_follows_what():
    weights, tree, text = small_model()
    state = np.random.default_rng(1).normal(size=(3, attention.DEPTH)).astype(np.float32)
    chances = attention.log_chances(weights, tree, np.repeat(state, 40, axis=0), np.tile(np.arange(40), 3))
    assert np.exp(chances).reshape(3, 40).sum(axis=1) == pytest.approx([1, 1, 1], abs=1e-4)
    texts = [text(30) for _ in range(50)]
    rnd = np.random.default_rng(2)
    fluent = attention.score(weights, tree, texts).sum()
    assert fluent > attention.score(weights, tree, [rnd.permutation(t) for t in texts]).sum() + 10 * len(texts)
    untrained = attention.new_weights(np.zeros(39, np.float32))
    assert fluent > attention.score(untrained, tree, texts).sum()


def test_each_id_is_scored_once_with_most_of_what_precedes_it():
    weights, tree, text = small_model(windows=200)
    long, stride = text(100), 8
    line = np.r_[39, long, 39]
    total = 0.0
    for i in range(1, len(line)):
        start = 0 if i <= attention.CONTEXT else -(-(i - attention.CONTEXT) // stride) * stride
        seen = np.full((1, attention.CONTEXT), 39)
        seen[0, : i - start] = line[start:i]
        state = attention.attend(weights, seen)[-1][0, i - start - 1 : i - start]
        total += attention.log_chances(weights, tree, state, line[i : i + 1])[0] / np.log(10)
    assert attention.score(weights, tree, [long, long[:0]], stride)[0] == pytest.approx(total, rel=1e-4)


def test_gradients_follow_the_loss():
    weights, tree, text = small_model(windows=64)
    weights = attention.Weights(*(x.astype(np.float64) for x in weights))
    windows = np.array([np.r_[39, text(attention.CONTEXT)] for _ in range(4)])
    loss = lambda w: -attention.log_chances(w, tree, attention.attend(w, windows[:, :-1])[-1].reshape(-1, attention.DEPTH), windows[:, 1:].ravel()).mean()
    rnd = np.random.default_rng(4)
    for name, grad in attention.gradients(weights, tree, windows[:, :-1], windows[:, 1:])._asdict().items():
        change = rnd.normal(size=grad.shape) * 1e-5
        more, less = (loss(weights._replace(**{name: getattr(weights, name) + sign * change})) for sign in (1, -1))
        assert (more - less) / 2 == pytest.approx((grad * change).sum(), rel=2e-2, abs=1e-9), name


def test_every_text_gives_windows_to_learn_from(spark):
    texts = [[5, 6, 7], [], [7] * 400, [6]] * 50
    rows = spark.createDataFrame([(np.array(t, np.int32).tobytes(),) for t in texts], "ids binary")
    windows = lm_scoring.stacked(bytes(r.window) for r in lm_scoring.training_windows(rows, 9, 0.01, every_text=True).collect())
    first = Counter(tuple(w[:3].tolist()) for w in windows)
    assert first[9, 5, 6] == first[9, 9, 9] == first[9, 6, 9] == 50 and len(windows) >= 200
    assert len(lm_scoring.training_windows(rows, 9, 1.0, every_text=False).collect()) == 50 * (3 + 13)


def equals_all_suffixes(spark, texts, depth):
    got = {r.doc_id: r for r in repeated_text.without_repeats(documents(spark, texts), depth).collect()}
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + depth] for t in raw for i in range(len(t) - depth + 1))
    for i, text in enumerate(raw):
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - depth + 1):
            if seen[text[k : k + depth]] > 1:
                gone[k : k + depth] = True
        assert bytes(got[i].kept) == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert (got[i].n_bytes, got[i].n_removed) == (len(text), gone.sum())
        assert got[i].n_spans == (np.diff(np.r_[0, gone.astype(int)]) == 1).sum()


@pytest.mark.parametrize(("depth", "group"), [(200, 5000), (60, 5000), (200, 1), (60, 1), (40, 1)])
def test_repeated_text_equals_all_suffixes(spark, texts, monkeypatch, depth, group):
    monkeypatch.setattr(repeated_text, "PIECE", 700)
    monkeypatch.setattr(repeated_text, "GROUP", group)
    equals_all_suffixes(spark, texts, depth)


def test_no_task_sorts_all_surroundings_of_a_common_phrase(spark, monkeypatch):
    """One phrase stands in most texts, with other words around it each time; some of these agree for long enough."""
    rnd = np.random.default_rng(8)
    words = lambda n: " ".join(f"w{x}" for x in rnd.integers(0, 1 << 30, n))
    phrase, before, after = "a phrase of over forty bytes that nearly all texts of this corpus share", words(12), words(12)
    around = [(words(12), words(12)) for _ in range(300)] + [(before, words(12)) for _ in range(20)] + [(words(12), after) for _ in range(20)]
    groups = []
    sort = repeated_text.sort_suffixes

    def watched(surroundings, depth):
        groups.extend(r["count"] for r in surroundings.groupBy("anchor").count().collect())
        return sort(surroundings, depth)

    monkeypatch.setattr(repeated_text, "GROUP", 50)
    monkeypatch.setattr(repeated_text, "sort_suffixes", watched)
    equals_all_suffixes(spark, [f"{a} {phrase} {b}" for a, b in around] + [words(30)], 200)
    assert max(groups, default=0) <= 50


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, ["a"]).where(F.lit(False))
    path = bpe.vocabulary_path()
    for result in (
        bpe.encode_documents(none, path), simhash.near_copies(none), secret_scan.scan(none), quality.judge(none), mixing.mix_plan(none),
        lm_scoring.score(none, path), repeated_text.without_repeats(none),
    ):
        assert result.count() == 0
    assert language.identify_held_out(none).count() == 0 and language.keep_recognised(none, language.learn(none)).count() == 0


def test_without_labels_every_language_is_unknown(spark):
    docs = documents(spark, ["some text", None, "123"], langs=[None] * 3)
    assert {(r.doc_id, r.lang_pred, r.score) for r in language.identify_held_out(docs).collect()} == {(i, "und", 0.0) for i in range(3)}
    assert [r.doc_id for r in language.keep_recognised(docs, language.learn(docs)).collect()] == [0]


def test_a_text_of_many_secrets_is_scanned_and_cleaned_in_one_pass(spark):
    # Made-up keys, all different.
    text = " ".join(f"Zk{i:07d}{'aB3' * 6} {i:016x}" for i in range(20_000))
    docs = documents(spark, [text, "plain"])
    started = time.monotonic()
    assert len(secret_scan.find(text)) == 40_000
    clean = {r.doc_id: r.text for r in secret_scan.redact(docs, secret_scan.scan(docs)).collect()}
    assert clean == {0: " ".join([secret_scan.MARK] * 40_000), 1: "plain"}
    assert time.monotonic() - started < 60


def test_spans_that_overlap_share_a_mark():
    assert secret_scan.without_spans("abcdefgh", [1, 2, 5], [4, 3, 6]) == f"a{secret_scan.MARK}e{secret_scan.MARK}gh"


def test_every_window_of_every_text_trains_the_model():
    weights, tree, text = small_model()
    line = pa.record_batch({"ids": pa.array([text(50 * attention.CONTEXT).astype(np.int32).tobytes(), b""], pa.binary())})
    seen, learned = lm_scoring.train_on_all(weights, tree, [line, line], 39)
    assert seen == 2 * (51 + 1) and not np.array_equal(learned.branch, weights.branch)
