"""Language of whole texts by a small convolutional network over bytes.

The network embeds each byte, slides filters of two, three and four bytes over
the text, keeps each filter's strongest response in a window of ``WINDOW``
bytes and turns those into language probabilities with a softmax. It is
trained in numpy on a bounded sample of labelled texts. A text's probabilities
are the mean over all of its windows, weighted by the bytes they hold.

To apply it, a filter's response is looked up instead of multiplied out: it is
a sum of terms that depend on one or two neighbouring bytes each, and those
terms are tabulated once per task.

The probabilities always add up to one, so they cannot tell that a text is in
none of the languages. For that, :class:`Usage` compares how usual its sequences
of letters are in the predicted language with texts that were held out.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.llm.batches import bounded

WINDOW = 256
WIDTHS = (2, 3, 4)
#: Bytes that the widest filter reads beyond the place where it starts.
BEYOND = max(WIDTHS) - 1
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
#: Each byte as it counts in sequences of letters: in lower case, and all that is no letter as 0.
PLAIN = np.array([b if b >= 128 or chr(b).isalpha() else 0 for b in bytes(range(256)).lower()], np.uint16)
#: Letters of usual text that each text is taken to hold besides its own, so that a few odd ones don't decide.
PRIOR_LETTERS = 50
#: Share of held-out windows that lie below what counts as usual.
UNUSUAL = 0.005


def letter_bins(data: np.ndarray) -> np.ndarray:
    """For each letter, a 16-bit hash of it with both its neighbours."""
    plain = np.pad(PLAIN[data], 1)
    bins = (plain[:-2] << 8 | plain[1:-1]) * np.uint16(40503) + plain[2:] * np.uint16(251)
    return bins[plain[1:-1] > 0]


@dataclass
class Usage:
    """How usual sequences of three letters are in each language."""

    weights: np.ndarray  # (languages, 1 << 16): log of each sequence's share
    usual: np.ndarray  # (languages,): mean weight in held-out windows
    least: np.ndarray  # (languages,): the least mean that counts as usual

    def mean(self, data: np.ndarray, language: int) -> float:
        found = self.weights[language][letter_bins(data)]
        return (found.sum(dtype=float) + PRIOR_LETTERS * self.usual[language]) / (len(found) + PRIOR_LETTERS)

    def fits(self, data: np.ndarray, language: int) -> bool:
        return self.mean(data, language) >= self.least[language]


def learn_usage(windows: np.ndarray, labels: np.ndarray, held: np.ndarray, languages: int) -> Usage:
    """Count the windows that are not ``held`` and find what is usual in those that are."""
    usage = Usage(np.empty((languages, 1 << 16), np.float32), np.zeros(languages), np.full(languages, -np.inf))
    for language in range(languages):
        own = labels == language
        counts = np.bincount(letter_bins(np.pad(windows[own & ~held], ((0, 0), (0, 1))).ravel()), minlength=1 << 16) + 0.1
        usage.weights[language] = np.log(counts / counts.sum())
        if (own & held).any():
            usage.usual[language] = usage.weights[language][letter_bins(np.pad(windows[own & held], ((0, 0), (0, 1))).ravel())].mean()
            usage.least[language] = np.quantile([usage.mean(w, language) for w in windows[own & held]], UNUSUAL, method="lower")
    return usage


@dataclass
class Model:
    """Weights of the network; ``languages`` names its outputs in order."""

    languages: list[str]
    embedding: np.ndarray  # (256, depth)
    filters: list[np.ndarray]  # (width, depth, filters) for each width
    dense: np.ndarray  # (all filters + 1, languages); the last row is the bias
    usage: Usage | None = None

    def features(self, data: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Pooled responses of windows, where each was strongest, and the embedded bytes."""
        embedded = self.embedding[data]
        pooled, places = [], []
        for weights in self.filters:
            width, depth, many = weights.shape
            run = np.concatenate([embedded[:, i : i + WINDOW] for i in range(width)], axis=2)
            response = run.reshape(-1, width * depth) @ weights.reshape(-1, many)
            response = response.reshape(len(data), WINDOW, many)
            places.append(response.argmax(axis=1))
            pooled.append(np.take_along_axis(response, places[-1][:, None], axis=1)[:, 0])
        return np.concatenate(pooled, axis=1), places, embedded

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled, 0) @ self.dense[:-1] + self.dense[-1]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Filter terms of the first two bytes (by pair of bytes), and of the next two."""
        first, then = [], []
        for weights in self.filters:
            terms = [self.embedding @ w for w in weights] + [np.zeros((256, weights.shape[2]))] * (4 - len(weights))
            pair = lambda a, b: (a[:, None] + b[None, :]).reshape(1 << 16, -1)
            first.append(pair(terms[0], terms[1]))
            then.append(pair(terms[2], terms[3]))
        return np.concatenate(first, axis=1).astype(np.float32), np.concatenate(then, axis=1).astype(np.float32)


#: Knows no language.
UNTAUGHT = Model([], np.zeros((256, 1), np.float32), [], np.zeros((1, 0), np.float32))


def train(
    windows: np.ndarray, labels: np.ndarray, languages: list[str],
    depth: int = 8, filters: int = 8, epochs: int = 12, batch: int = 128, rate: float = 0.01, seed: int = 5,
) -> Model:
    """Fit the network to ``windows`` (``WINDOW + BEYOND`` bytes each) with Adam."""
    random = np.random.default_rng(seed)
    draw = lambda *shape: random.normal(0, 1 / np.sqrt(np.prod(shape[:-1])), shape).astype(np.float32)
    model = Model(
        languages, random.normal(0, 0.5, (256, depth)).astype(np.float32), [draw(w, depth, filters) for w in WIDTHS],
        np.vstack([draw(filters * len(WIDTHS), len(languages)), np.zeros((1, len(languages)), np.float32)]),
    )
    weights = [model.embedding, *model.filters, model.dense]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for at in range(0, len(order), batch):
            some = order[at : at + batch]
            data = windows[some]
            pooled, places, embedded = model.features(data)
            error = model.probabilities(pooled)
            error[np.arange(len(some)), labels[some]] -= 1
            error /= len(some)
            active = np.maximum(pooled, 0)
            grads = [np.zeros_like(w) for w in weights]
            grads[-1][:-1], grads[-1][-1] = active.T @ error, error.sum(axis=0)
            back = (error @ model.dense[:-1].T) * (pooled > 0)
            row = np.arange(len(some))[:, None]
            for k, (filter_, place) in enumerate(zip(model.filters, places, strict=True)):
                flow = back[:, k * filters : (k + 1) * filters]
                for i in range(len(filter_)):
                    grads[1 + k][i] = np.einsum("bfd,bf->df", embedded[row, place + i], flow)
                    np.add.at(grads[0], data[row, place + i], flow[:, :, None] * filter_[i].T[None])
            step += 1
            for weight, grad, mean, square in zip(weights, grads, means, squares, strict=True):
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad * grad - square)
                weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def predict(model: Model, tables: tuple[np.ndarray, np.ndarray], texts: list[bytes]) -> np.ndarray:
    """Language probabilities of whole texts, one row each; none may be empty."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    windows = -(-(sizes + BEYOND) // WINDOW)
    starts = np.cumsum(windows) - windows
    data = np.zeros(windows.sum() * WINDOW + BEYOND, np.uint8)
    for text, start in zip(texts, (starts * WINDOW).tolist(), strict=True):
        data[start : start + len(text)] = np.frombuffer(text, np.uint8)
    pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    first, then = tables
    found = np.empty((windows.sum(), len(model.languages)))
    for at in range(0, len(found), 64):
        end = min(at + 64, len(found))
        response = first[pairs[at * WINDOW : end * WINDOW]]
        response += then[pairs[at * WINDOW + 2 : end * WINDOW + 2]]
        found[at:end] = model.probabilities(response.reshape(end - at, WINDOW, -1).max(axis=1))
    place = np.arange(len(found)) - np.repeat(starts, windows)
    held = np.clip(np.repeat(sizes, windows) - place * WINDOW, 0, WINDOW)
    return np.add.reduceat(found * held[:, None], starts, axis=0) / sizes[:, None]


def learn(
    labelled: DataFrame, texts_per_language: int = 600, windows_per_text: int = 4,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> Model:
    """Train on a sample of ``labelled``, which is all this reads of it.

    About ``texts_per_language`` texts of each language are drawn by a hash of
    their id, and ``windows_per_text`` windows, evenly spread, from each. Rows
    with no text or language are left out. If nothing is left to learn from, the
    model knows no language.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    )
    counts = {r["lang"]: r["count"] for r in labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).groupBy(F.col(lang_col).alias("lang")).count().collect()}
    if not counts:
        return UNTAUGHT
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, texts_per_language / n))])
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < shares[F.col("lang")] * F.lit(float(1 << 30)))
    reach = WINDOW + BEYOND

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            langs, windows, held = [], [], []
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                raw = text.encode()
                last = max(0, len(raw) - reach)
                for start in sorted({last * i // max(1, windows_per_text - 1) for i in range(windows_per_text)}):
                    langs.append(lang)
                    held.append(zlib.crc32(raw) % 4 == 0)
                    windows.append(raw[start : start + reach].ljust(reach, b"\0"))
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(windows, pa.binary()), pa.array(held, pa.bool_())], names=["lang", "bytes", "held"])

    rows = drawn.mapInArrow(cut, "lang string, bytes binary, held boolean").orderBy("lang", "bytes", "held").collect()
    if not rows:
        return UNTAUGHT
    languages = sorted({r["lang"] for r in rows})
    labels = np.array([languages.index(r["lang"]) for r in rows])
    windows = np.frombuffer(b"".join(bytes(r["bytes"]) for r in rows), np.uint8).reshape(-1, reach)
    model = train(windows, labels, languages)
    model.usage = learn_usage(windows, labels, np.array([r["held"] for r in rows]), len(languages))
    return model


class Identifier:
    """Applies a model to the texts of Arrow batches, within one task."""

    def __init__(self, model: Model) -> None:
        self.model, self.tables = model, model.tables() if model.languages else None

    def guess(self, texts: pa.Array) -> list[tuple[str, float]]:
        """Language and probability of each text; ``und`` and 0 if it is NULL or has no letter, or no language is known."""
        if not self.model.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        raw = [t.encode() if t and LETTER.search(t) else b"" for t in texts.to_pylist()]
        known = [t for t in raw if t]
        found = iter(predict(self.model, self.tables, known) if known else ())
        return [(self.model.languages[(p := next(found)).argmax()], min(1.0, float(p.max()))) if t else (UNKNOWN, 0.0) for t in raw]

    def recognises(self, text: str, language: str) -> bool:
        """Whether ``text`` is written as texts in ``language`` are."""
        usage = self.model.usage
        return usage is None or usage.fits(np.frombuffer(text.encode(), np.uint8), self.model.languages.index(language))


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its probability) of every whole text.

    One row per input row, repeated rows included. A text that is NULL or has
    no letter is ``und`` with score 0.
    """
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = T.StructType([named.schema["doc_id"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(sent.value)
        for batch in bounded(batches, "text"):
            names, scores = zip(*identifier.guess(batch.column("text")), strict=True)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=schema.names)

    return named.mapInArrow(apply, schema)


def keep_recognised(docs: DataFrame, model: Model, least: float = 0.3, text_col: str = "text") -> DataFrame:
    """Drop the rows whose text is in no language that ``model`` knows, or in one with a probability under ``least``; all columns stay.

    A text that is NULL or has no letter goes, too. If the model knows no
    language at all, all others stay.
    """
    if not model.languages:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(sent.value)
        for batch in bounded(batches, text_col):
            texts = batch.column(text_col)
            kept = [
                lang != UNKNOWN and score >= least and identifier.recognises(text, lang)
                for text, (lang, score) in zip(texts.to_pylist(), identifier.guess(texts), strict=True)
            ]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(apply, docs.schema)


def fold(id_col: str, folds: int) -> Column:
    """The fold, 0 to ``folds - 1``, of a document by its id."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def outside_fold(docs: DataFrame, folds: int = 3, held: int = 1, id_col: str = "doc_id") -> DataFrame:
    """The documents to learn from: all but those of fold ``held``."""
    return docs.where(F.coalesce(fold(id_col, folds) != held, F.lit(True)))


def identify_held_out(docs: DataFrame, folds: int = 3, held: int = 1) -> DataFrame:
    """Predict every document's language with a model that never saw fold ``held``; ``held_out`` marks that fold."""
    return identify(docs, learn(outside_fold(docs, folds, held))).select(
        "doc_id", F.coalesce(fold("doc_id", folds) == held, F.lit(False)).alias("held_out"), "lang_pred", "score"
    )
