"""Byte-pair encoding of whole texts with a published vocabulary, and decoding.

The vocabulary is a ``tokenizers`` JSON file whose model is BPE with a
word-end suffix over byte-level characters, after NFC and lower-casing.
Merging keeps a segment tree over the ranks of adjacent pairs: the root names
the lowest rank, the way down prefers the left child and so finds its leftmost
pair, and a merge updates three leaves and their ancestors. Trees of equal
size are worked on together, one numpy row per piece of text; a piece of over
``LONGEST_ROW`` bytes gets a tree of its own.

No piece crosses white space, so a task encodes each distinct word once and
keeps it in a cache of bounded size.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.llm.batches import bounded, list_array

VOCABULARY = "word_bpe_49k.json"
LONGEST_ROW = 64
CACHED_WORDS = 600_000
ROWS = 20_000
NONE = np.iinfo(np.int32).max
#: Closes the ids of a word; no id has these bytes.
END = b"\xff" * 4


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, which defaults to the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself where it prints, else one from U+0100 on."""
    printing = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printing else next(others)) for b in range(256)]


class Encoder:
    """Encodes words and decodes ids with one vocabulary."""

    def __init__(self, spec: str, cached_words: int = CACHED_WORDS) -> None:
        self.cached_words = cached_words
        settings = json.loads(spec)
        model = settings["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.tokens = [""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        self.first = np.array([ids[c] for c in byte_characters()], np.int32)
        self.last = np.array([ids[c + suffix] for c in byte_characters()], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int32)
        keys = np.array([ids[a] * len(self.tokens) + ids[b] for a, b in pairs], np.int64)
        self.rank_at = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.rank_at]
        self.ranks = dict(zip(keys.tolist(), range(len(keys)), strict=True))
        self.special_at = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        # Pieces as the vocabulary defines them: common English endings, runs of letters, single digits, runs of the rest; a line end closes a word.
        self.piece_at = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+|\n")
        self.merged_pieces: dict[str, bytes] = {"\n": END}
        self.cache: dict[str, bytes] = {}
        self.missed = 0

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, ``NONE`` where it never merges."""
        key = left.astype(np.int64) * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank_at[at], NONE)

    def merge_rows(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Merge ``pieces`` of up to ``width`` bytes (a power of two) together, each with its own tree."""
        n = len(pieces)
        size = np.fromiter(map(len, pieces), np.int64, n)
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        ids = np.zeros((n, width + 1), np.int32)
        ids[:, :width] = self.first[raw]
        row = np.arange(n)
        ids[row, size - 1] = self.last[raw[row, size - 1]]
        place = np.arange(width + 1)
        alive = place[:width] < size[:, None]
        follow = np.where(place + 1 < size[:, None], place + 1, width)
        before = np.broadcast_to(place - 1, follow.shape).copy()
        tree = np.full((n, 2 * width), NONE, np.int32)
        paired = place[: width - 1] + 1 < size[:, None]
        tree[:, width : 2 * width - 1][paired] = self.rank(ids[:, : width - 1][paired], ids[:, 1:width][paired])
        for level in range(width.bit_length() - 2, -1, -1):
            at = 1 << level
            tree[:, at : 2 * at] = tree[:, 2 * at : 4 * at].reshape(n, at, 2).min(axis=2)
        flat = tree.reshape(-1)
        row = row[tree[:, 1] < NONE]
        while len(row):
            base = row * (2 * width)
            lowest = flat[base + 1]
            node = np.ones(len(row), np.int64)
            for _ in range(width.bit_length() - 1):
                node *= 2
                node += flat[base + node] != lowest
            i = node - width
            j = follow[row, i]
            k, p = follow[row, j], before[row, i]
            ids[row, i] = self.merged[lowest]
            alive[row, j] = False
            follow[row, i] = k
            before[row, k] = i
            flat[base + width + j] = NONE
            flat[base + width + i] = np.where(k < width, self.rank(ids[row, i], ids[row, k]), NONE)
            left = np.maximum(p, 0)
            flat[base + width + left] = np.where(p >= 0, self.rank(ids[row, left], ids[row, i]), flat[base + width + left])
            nodes = [i + width, j + width, left + width]
            for _ in range(width.bit_length() - 1):
                for which, leaf in enumerate(nodes):
                    nodes[which] = up = leaf >> 1
                    flat[base + up] = np.minimum(flat[base + 2 * up], flat[base + 2 * up + 1])
            row = row[flat[base + 1] < NONE]
        merged, ends = ids[:, :width][alive].tobytes(), np.cumsum(alive.sum(axis=1)) * 4
        return [merged[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def merge_long(self, piece: bytes) -> bytes:
        """Merge one piece of any length with a tree of its own."""
        ids = [*self.first[np.frombuffer(piece[:-1], np.uint8)].tolist(), int(self.last[piece[-1]])]
        n, many = len(ids), len(self.tokens)
        width = 1 << (n - 1).bit_length()
        follow, before = list(range(1, n + 1)), list(range(-1, n))
        tree = [NONE] * (2 * width)
        tree[width : width + n - 1] = [self.ranks.get(a * many + b, NONE) for a, b in zip(ids, ids[1:], strict=False)]
        for at in range(width - 1, 0, -1):
            tree[at] = min(tree[2 * at], tree[2 * at + 1])

        def put(leaf: int, rank: int) -> None:
            at = leaf + width
            tree[at] = rank
            while at > 1:
                at >>= 1
                tree[at] = min(tree[2 * at], tree[2 * at + 1])

        while (lowest := tree[1]) < NONE:
            at = 1
            while at < width:
                at = 2 * at + (tree[2 * at] != lowest)
            i = at - width
            j = follow[i]
            k, p = follow[j], before[i]
            ids[i], ids[j], follow[i] = int(self.merged[lowest]), -1, k
            before[k] = i
            put(j, NONE)
            put(i, self.ranks.get(ids[i] * many + ids[k], NONE) if k < n else NONE)
            if p >= 0:
                put(p, self.ranks.get(ids[p] * many + ids[i], NONE))
        return np.array([i for i in ids if i >= 0], np.int32).tobytes()

    def merge(self, pieces: Iterable[str]) -> None:
        """Merge ``pieces`` and keep their ids in ``merged_pieces``."""
        rows: dict[int, list[bytes]] = {}
        for piece in pieces:
            raw = piece.encode()
            if len(raw) > LONGEST_ROW:
                self.merged_pieces[piece] = self.merge_long(raw)
            else:
                rows.setdefault(max(2, 1 << (len(raw) - 1).bit_length()), []).append(raw)
        for width, found in rows.items():
            for at in range(0, len(found), ROWS):
                part = found[at : at + ROWS]
                self.merged_pieces.update(zip(map(bytes.decode, part), self.merge_rows(part, width), strict=True))

    def learn(self, words: list[str]) -> None:
        """Encode ``words``, none of which holds white space, into the cache."""
        if not words:
            return
        # Each character is lower-cased by itself, so a final sigma becomes no other letter.
        plain = unicodedata.normalize("NFC", "\n".join(words)).replace("Σ", "σ").lower()
        pieces = self.piece_at.findall(plain)
        if len(self.merged_pieces) > self.cached_words:
            self.merged_pieces = {"\n": END}
        self.merge(set(pieces) - self.merged_pieces.keys())
        ids = b"".join(map(self.merged_pieces.__getitem__, pieces)).split(END)
        self.cache.update(zip(words, ids, strict=True))

    def learn_special(self, word: str) -> None:
        """Encode a word that holds special tokens; what stands between them is encoded as words are."""
        parts = [p for p in self.special_at.split(word) if p]
        self.learn([p for p in parts if p not in self.special])
        ids = [np.int32(self.special[p]).tobytes() if p in self.special else self.cache[p] for p in parts]
        self.cache[word] = b"".join(ids)

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The ids of each text."""
        return self.encode_words([t.split() if not any(c in t for c in "\x1c\x1d\x1e\x1f") else [w for w in regex.split(r"\p{White_Space}+", t) if w] for t in texts])

    def encode_words(self, texts: Iterable[list[str]]) -> list[np.ndarray]:
        """The ids of each text, given as its words; no word may hold a line end."""
        words = list(texts)
        missing = set().union(*words) - self.cache.keys()
        self.missed += len(missing)
        special = [w for w in missing if self.special_at.search(w)] if any("<|" in w for w in missing) else []
        self.learn(list(missing.difference(special)))
        for word in special:
            self.learn_special(word)
        found = [np.frombuffer(b"".join(map(self.cache.__getitem__, w)), np.int32) for w in words]
        if self.missed > 20 * self.cached_words:  # the texts may have changed since the cache was filled
            self.cache, self.missed = {}, 0
        elif len(self.cache) > self.cached_words:
            for word in missing:
                self.cache.pop(word, None)
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids``, word ends and special tokens included, separated by blanks."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def encode_documents(docs: DataFrame, tokenizer: str, decode: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each whole text and, unless ``decode`` is false, decode it again.

    ``tokenizer`` is the path of the vocabulary file, read once by the driver.
    Returns one row per input row, repeated rows included: ``doc_id``,
    ``token_ids`` (array of int) and ``decoded`` if asked for. A NULL or empty text has no
    ids and decodes to the empty string; other columns are left out.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("doc_id", id_type),
        T.StructField("token_ids", T.ArrayType(T.IntegerType())),
        *[T.StructField("decoded", T.StringType())] * decode,
    ])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(spec.value)
        for batch in bounded(batches, "text"):
            ids = encoder.encode(t or "" for t in batch.column("text").to_pylist())
            columns = [batch.column("doc_id"), list_array(np.concatenate(ids), map(len, ids))]
            if decode:
                columns.append(pa.array(map(encoder.decode, ids), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(encode, schema)


def token_digests(encoded: DataFrame) -> DataFrame:
    """Size and SHA-256 digests of encoded documents: the ids joined by blanks, and the decoded text."""
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
