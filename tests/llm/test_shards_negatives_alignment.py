"""Shards, hard negatives and token alignment against brute force on small made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm import alignment, hard_negatives, sharding


def documents(spark, texts):
    """Made-up documents; ``size``, ``shard`` and ``block`` are there to clash with names that operators use."""
    rows = [(i, t, "x", 9, 9) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, size string, shard int, block int").repartition(3)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(9)
    made = [" ".join(rnd.choices(["tokens", "naïve", "漢字", "e", "overlap", "x1"], k=rnd.randint(1, 60))) for _ in range(300)]
    return [None, "", " ", "\n\n  a", "<|endoftext|> <s> <0x41>", "a▁b", "é \x00 🎉", "long " * 3000, "wide" + " " * 12000 + "x", *[made[0]] * 150, *made]


def test_shards_are_even_and_gapless_and_cut_few_texts(spark, texts):
    docs = documents(spark, texts)
    rows = sharding.shard(docs).collect()
    assert set(rows[0].asDict()) == {"doc_id", "text", "block", "size", "shard", "slot"}
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all(r.size == len((texts[r.doc_id] or "").encode()) + 1 and r.text == texts[r.doc_id] for r in rows)
    fair, longest = sum(r.size for r in rows) / 16, max(r.size for r in rows)
    shards = {s: [r for r in rows if r.shard == s] for s in range(16)}
    below = np.cumsum([sum(r.size for r in shards[s]) for s in range(16)])
    assert np.abs(below - fair * np.arange(1, 17)).max() <= max(longest / 2, fair / 1000)
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in shards.values())
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, sharding.shard(docs.repartition(7)).collect()), key=str)


def test_copies_stay_together_where_the_tolerance_allows(spark):
    docs = documents(spark, [f"text {i // 4}" for i in range(8000)])
    rows = sharding.shard(docs, shards=5, tolerance=0.05).collect()
    assert max(len({r.shard for r in rows if r.text == text}) for text in {r.text for r in rows[:500]}) == 1
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.size
    assert max(sizes.values()) <= 1.1 * sum(sizes.values()) / 5


def test_one_text_in_nearly_all_rows_is_cut(spark):
    sizes = sharding.shard(documents(spark, ["the same text"] * 3000 + ["other"]), shards=4).groupBy("shard").count().collect()
    assert len(sizes) == 4 and all(749 <= r["count"] <= 752 for r in sizes)


@pytest.mark.parametrize("block", [4096, 16])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ROWS", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", block)
    rnd = np.random.default_rng(3)
    centre = rnd.normal(size=6)
    vectors = [np.round(centre + rnd.normal(0, 0.4, 6), 1).tolist() for _ in range(240)]
    vectors[17] = vectors[30] = vectors[51]
    vectors += [None, [], [float("nan")] * 6, [None] + [1.0] * 5, [float("inf")] * 6, [1.0, 2.0], [0.0] * 6]
    labels = [i % 3 - 1 if i % 11 else None for i in range(len(vectors))]
    rows = [(i - 5, v, k, 1) for i, (v, k) in enumerate(zip(vectors, labels, strict=True))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, score int").repartition(3)
    got = sorted(map(tuple, hard_negatives.mine(df, F.col("id") % 10 == 0).collect()))

    usable = [(i, np.floor(256 * np.array(v)).astype(int), k) for i, v, k, _ in rows if k is not None and v and None not in v and np.isfinite(v).all()]
    expected = []
    for anchor, vector, label in usable:
        if anchor % 10:
            continue
        scored = sorted((-int(vector @ v), i, k) for i, v, k in usable if i != anchor and len(v) == len(vector))
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(i, -s) for s, i, k in scored if k != label and 80 * -minus <= 100 * -s <= 100 * -minus][:5]
            expected += [(anchor, positive, rank, i, -minus, s) for rank, (i, s) in enumerate(near, 1)]
    assert got == sorted(expected) and len(got) > 100


def test_alignment_equals_byte_by_byte_comparison(spark, texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    paths = alignment.tokenizer_paths()
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    letters = alignment.byte_characters()
    groups, links = {}, {}
    for n, text in enumerate(texts):
        whole = (" " + (text or "")).encode()
        a = [(i, bytes(letters.index(c) for c in first.id_to_token(i))) for i in first.encode(whole.decode(), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
        groups[n], links[n] = [], []
        if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
            continue
        owners = [[k for k, (_, t) in enumerate(side) for _ in t] for side in (a, b)]
        seen = list(dict.fromkeys(zip(*owners, strict=True)))
        links[n] = [(a[i][0], b[j][0]) for i, j in seen]
        ends = [set(np.cumsum([len(t) for _, t in side]).tolist()) for side in (a, b)]
        at, cut = 0, sorted(ends[0] & ends[1])
        for end in cut:
            groups[n].append("|".join(",".join(str(side[k][0]) for k in dict.fromkeys(owner[at:end])) for side, owner in zip((a, b), owners, strict=True)))
            at = end
    counts = Counter(pair for line in links.values() for pair in line)
    highest = Counter()
    for (_, j), count in counts.items():
        highest[j] = max(highest[j], count)
    got = {r.doc_id: r for r in alignment.align_documents(documents(spark, texts), paths, block_bytes=2000).collect()}
    assert len(got) == len(texts) and sum(not g for g in groups.values()) in range(2, 9)
    for n in groups:
        assert got[n].groups == ";".join(groups[n]) and (got[n].n_groups, got[n].n_links) == (len(groups[n]), len(links[n]))
        assert got[n].count_sum == sum(counts[p] for p in links[n]) and got[n].n_best == sum(counts[p] == highest[p[1]] for p in links[n])
        if groups[n]:
            assert got[n].n_a == sum(g.split("|")[0].count(",") + 1 for g in groups[n])


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, ["a"]).where(F.lit(False))
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    for result in (sharding.shard(none), alignment.align_documents(none, alignment.tokenizer_paths()), hard_negatives.mine(vectors, F.lit(True))):
        assert result.count() == 0
