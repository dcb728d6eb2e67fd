"""How likely whole texts are under a small causal self-attention model.

Texts are subword ids, and the model is that of :mod:`playmart.llm.attention`.
It starts from how often each id occurs in all training documents. A bounded
number of windows then gives it a first shape on the driver, from which every task
trains it on all windows of its documents; what they learn is averaged over the
cluster, so no task or driver holds more than its part. To score a text,
overlapping windows are stacked and run together under a causal mask, and each id
counts in the one window that sees most of what precedes it.

A plain word-frequency score of the same texts comes along as a baseline.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.llm.attention import CONTEXT, Tree, Weights, build_tree, new_weights, train
from playmart.llm.attention import score as attention_score
from playmart.llm.batches import bounded
from playmart.llm.bpe import Encoder
from playmart.llm.language import fold, outside_fold
from playmart.session import reliable_checkpoint, scratch_path

#: Windows that train the model before it is sent out, and how often they are used if there are fewer.
FIRST_WINDOWS, LEAST_STEPS, MOST_EPOCHS = 100_000, 200_000, 8
#: The most frequent words, whose counts every task holds; the counts of others come by a join.
COMMON_WORDS = 200_000
#: Words whose ids a task keeps, and bytes of text that it looks at together; the model and the counts need room beside them.
CACHED_WORDS, TEXT_BYTES = 200_000, 1 << 20
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 150_000


def words_of(text: str | None) -> list[str]:
    """Words between ASCII white space, with A-Z in lower case."""
    lower = (text or "").encode().lower()
    if lower.isascii() and not any(c in lower for c in b"\x1c\x1d\x1e\x1f"):
        return lower.decode().split()
    return [w.decode() for w in lower.split()]


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``count`` over all texts of ``docs``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def sent() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()).cast(pa.string()), pa.array(held.values(), pa.int64())], names=["word", "count"])

        for batch in bounded(batches, "text", TEXT_BYTES):
            for text in batch.column("text").to_pylist():
                held.update((text or "").encode().lower().split())
            if len(held) > HELD_WORDS:
                yield sent()
                held.clear()
        yield sent()

    return docs.select("text").mapInArrow(count, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))


def cut_windows(batches: Iterable[pa.RecordBatch], end: int, share: float, every_text: bool) -> Iterator[list[bytes]]:
    """Stretches of ``CONTEXT + 1`` ids, about ``share`` of all, and with ``every_text`` at least one of each text.

    Before a text, and after it as far as needed, stands ``end``.
    """
    for batch in bounded(batches, "ids", TEXT_BYTES):
        found = []
        for raw in batch.column("ids").to_pylist():
            ids = np.frombuffer(raw, np.int32)
            starts = np.arange(0, len(ids) + 1, CONTEXT)
            random = np.random.default_rng(zlib.crc32(raw))
            drawn = random.random(len(starts)) < share
            if every_text:
                drawn[random.integers(len(starts))] = True
            if drawn.any():
                line = np.concatenate([[end], ids, np.full(CONTEXT, end)]).astype(np.int32)
                found += [line[start : start + CONTEXT + 1].tobytes() for start in starts[drawn].tolist()]
        yield found


def training_windows(docs: DataFrame, end: int, share: float, every_text: bool) -> DataFrame:
    """``window``: what :func:`cut_windows` finds in the ``ids`` of ``docs``."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in cut_windows(batches, end, share, every_text):
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["window"])

    return docs.select("ids").mapInArrow(cut, "window binary")


def stacked(windows: Iterable[bytes]) -> np.ndarray:
    """Windows as rows of a matrix, in an order that their number and content alone decide."""
    return np.frombuffer(b"".join(sorted(windows)), np.int32).reshape(-1, CONTEXT + 1)


def train_on_all(weights: Weights, tree: Tree, batches: Iterable[pa.RecordBatch], end: int) -> tuple[int, Weights]:
    """Train on every window of the ``ids`` in ``batches``, a stretch of text at a time; how many there were, and the weights."""
    seen = 0
    for found in cut_windows(batches, end, 1.0, every_text=False):
        if found:
            weights = train(weights, tree, stacked(found), rate=0.002)
            seen += len(found)
    return seen, weights


def learn(docs: DataFrame, ends: int, end: int) -> tuple[Weights, Tree]:
    """Train on the ``ids`` of the ``ends`` texts of ``docs``; all ids lie below ``end``, which closes a text.

    The model starts from how frequent each id is in all of them. About
    ``FIRST_WINDOWS`` windows then train it on the driver. From there, every task
    goes on with all windows of its texts, and the mean of what the tasks learn,
    by their number of windows, is the model.
    """

    def count_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(end, np.int64)
        for batch in bounded(batches, "ids", TEXT_BYTES):
            total += np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), np.int32), minlength=end)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "count"])

    by_id = docs.select("ids").mapInArrow(count_ids, "id long, count long").groupBy("id").agg(F.sum("count").alias("count")).collect()
    ids = np.zeros(end + 1)
    for row in by_id:
        ids[row["id"]] = row["count"]
    ids[end] = ends
    tree, odds = build_tree(ids)
    weights = new_weights(odds)
    share = min(1.0, FIRST_WINDOWS * CONTEXT / max(1.0, ids.sum()))
    first = stacked(bytes(r["window"]) for r in training_windows(docs, end, share, every_text=False).toLocalIterator())
    if len(first):
        weights = train(weights, tree, first, epochs=min(MOST_EPOCHS, -(-LEAST_STEPS // len(first))))
    if not ends:
        return weights, tree
    sent = docs.sparkSession.sparkContext.broadcast((weights, tree))

    def go_on(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, weights = train_on_all(*sent.value, batches, end)
        if seen:
            learned = np.concatenate([x.ravel() for x in weights])
            yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([learned.tobytes()], pa.binary())], names=["windows", "weights"])

    def add(a: tuple, b: tuple) -> tuple:
        return a[0] + b[0], a[1] + b[1]

    # Stored first, so that no task trains in one Python process while it adds up in another.
    docs.select("ids").mapInArrow(go_on, "windows long, weights binary").write.parquet(path := scratch_path(docs.sparkSession, "learned"))
    learned = docs.sparkSession.read.schema("windows long, weights binary").parquet(path).rdd
    total, sums = learned.map(lambda r: (r["windows"], r["windows"] * np.frombuffer(r["weights"], np.float32).astype(float))).treeReduce(add)
    parts = np.split((sums / total).astype(np.float32), np.cumsum([x.size for x in weights])[:-1])
    return Weights(*(x.reshape(old.shape) for x, old in zip(parts, weights, strict=True))), tree


def score(docs: DataFrame, tokenizer: str, folds: int = 5, held: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text with what the documents outside fold ``held`` teach.

    Returns one row per input row, repeated rows included: ``doc_id``,
    ``held_out`` (in that fold), ``n_tokens`` (words and one end), ``n_known``
    (of them, those in training documents), ``train_tokens``, ``base_score``
    (log10 by word frequency) and ``score`` (log10 by the attention model). A
    NULL text is empty. If no document is left to learn from, nothing is known
    and the scores rest on unseen words and untrained weights.
    """
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    with_ids = T.StructType([*named.schema.fields, T.StructField("ids", T.BinaryType())])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(spec.value, CACHED_WORDS)
        for batch in bounded(batches, "text", TEXT_BYTES):
            ids = encoder.encode_words(map(words_of, batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([np.asarray(x, np.int32).tobytes() for x in ids], pa.binary())], names=with_ids.names)

    named.mapInArrow(encode, with_ids).write.parquet(path := scratch_path(docs.sparkSession, "encoded"))
    named = docs.sparkSession.read.schema(with_ids).parquet(path)
    training = outside_fold(named, folds, held)
    counts = reliable_checkpoint(word_counts(training))
    ends = training.count()
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    tokens, kinds = total + ends, distinct + (ends > 0)
    frequent = counts.orderBy(F.desc("count"), "word").limit(COMMON_WORDS).select("word", F.log10(F.col("count") + 0.5).alias("weight"))
    common = docs.sparkSession.sparkContext.broadcast({r["word"]: r["weight"] for r in frequent.toLocalIterator()})
    model = docs.sparkSession.sparkContext.broadcast(learn(training, ends, len(Encoder(spec.value).tokens)))
    end_weight = float(np.log10(ends + 0.5))

    schema = T.StructType([
        named.schema["row"], named.schema["doc_id"], T.StructField("n_tokens", T.LongType()), T.StructField("common", T.LongType()),
        T.StructField("weight", T.DoubleType()), T.StructField("rare", T.ArrayType(T.StringType())),
    ])

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = common.value
        for batch in bounded(batches, "text", TEXT_BYTES):
            words = [words_of(t) for t in batch.column("text").to_pylist()]
            known = [[*map(weights.get, line)] for line in words]
            rare = [[w for w, weight in zip(line, found, strict=True) if weight is None] for line, found in zip(words, known, strict=True)]
            size = np.fromiter(map(len, words), np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), batch.column("doc_id"), pa.array(size + 1), pa.array(size - np.fromiter(map(len, rare), np.int64)),
                pa.array([sum(filter(None, found)) for found in known], pa.float64()), pa.array(rare, pa.list_(pa.string())),
            ], names=schema.names)

    def attend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "ids", TEXT_BYTES):
            scores = attention_score(*model.value, [np.frombuffer(x, np.int32) for x in batch.column("ids").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(scores)], names=["row", "score"])

    # Words and ids are read in passes of their own, as both at once take twice the memory.
    scores = named.select("row", "ids").mapInArrow(attend, "row long, score double")
    scored = reliable_checkpoint(named.select("row", "doc_id", "text").mapInArrow(weigh, schema))
    each = scored.select("row", F.explode("rare").alias("word"))
    rare = each.join(counts, "word", "left").groupBy("row").agg(
        F.count("count").alias("rare_known"), F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("rare_weight")
    )
    all_weights: Column = F.col("weight") + F.coalesce("rare_weight", F.lit(0.0)) + end_weight
    return scored.join(scores, "row").join(rare, "row", "left").select(
        "doc_id", F.coalesce(fold("doc_id", folds) == held, F.lit(False)).alias("held_out"), "n_tokens",
        (F.col("common") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (all_weights - F.col("n_tokens") * float(np.log10(tokens + 0.5 * (kinds + 1)))).alias("base_score"), "score",
    )
