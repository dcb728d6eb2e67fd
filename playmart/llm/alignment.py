"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text's bytes into intervals. All intervals are sorted by
their start and the furthest end so far is carried along; where a start reaches
it, a group closes, and both tokenizers agree on that place. Inside the groups,
every stretch of bytes between two starts links the token that covers it on
either side.

How often two ids are linked is counted over the whole corpus. Texts are worked
on in blocks of bounded size; each block sends in its distinct pairs of ids and
gets back the counts of just these, so that no table of all pairs is broadcast.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.batches import bounded, list_array
from playmart.llm.bpe import byte_characters
from playmart.session import scratch_path

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How a byte-level BPE splits texts before it merges.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts are encoded in parts of this many bytes, as a token takes far more memory inside the libraries than here.
PART_BYTES = 1 << 18
#: A pair of ids is one number: the id of the first tokenizer, shifted, and that of the second.
SHIFT = 32


def tokenizer_paths(folder: str | None = None) -> tuple[str, str]:
    """The two vocabulary files in ``folder``, which defaults to the one named by TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, BYTE_LEVEL), os.path.join(folder, PIECES)


class Side(NamedTuple):
    """One tokenizer: ids of texts, and the bytes of each id."""

    encode: Callable[[list[str]], list[np.ndarray]]
    tokens: list[bytes]


def byte_level(spec: bytes) -> Side:
    """A byte-level BPE, given as a ``tokenizers`` JSON file, reading a blank before each text.

    ``tiktoken`` encodes with the same vocabulary several times faster, but its
    split pattern runs out of stack on very long white space, where the
    ``tokenizers`` library takes over.
    """
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    model = json.loads(spec)["model"]
    ids, byte_of = model["vocab"], {c: b for b, c in enumerate(byte_characters())}
    merged = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if any(i >= j for i, j in zip(merged, merged[1:], strict=False)):
        raise ValueError("the ids of the vocabulary do not follow the order of its merges")
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in ids.items() if all(c in byte_of for c in token)}
    tokens = [b""] * (max(ids.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    library = Tokenizer.from_str(spec.decode())
    library.encode_special_tokens = True  # their strings in a text are ordinary text
    fast = Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    long_space = re.compile(r"\s{10000}")

    def encode(text: str) -> np.ndarray:
        if len(text) >= 10000 and long_space.search(text):
            return np.array(library.encode(text, add_special_tokens=False).ids, np.int32)
        return fast.encode_to_numpy(text, disallowed_special=()).astype(np.int32)

    return Side(lambda texts: [encode(" " + t) for t in texts], tokens)


def pieces(model: bytes) -> Side:
    """A ``sentencepiece`` model, which puts the blank before each text itself."""
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_proto=model)
    names = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    tokens = [bytes([int(n[1:-1], 16)]) if library.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    return Side(lambda texts: [np.array(ids, np.int32) for ids in library.encode(texts, num_threads=1)], tokens)


class Aligned(NamedTuple):
    """Tokens of several texts one after another, their groups and their links."""

    order: np.ndarray  #: tokens by start, as places in the first tokenizer's ids followed by the second's
    opens: np.ndarray  #: whether each of them opens a group
    groups: np.ndarray  #: the byte at which each group starts
    links: np.ndarray  #: per link, the places in the ids of either tokenizer
    starts: np.ndarray  #: the byte at which each link starts


def align(a_sizes: np.ndarray, b_sizes: np.ndarray) -> Aligned:
    """Align two sequences of token sizes in bytes that add up to the same."""
    ends = np.concatenate([np.cumsum(a_sizes), np.cumsum(b_sizes)])
    starts = ends - np.concatenate([a_sizes, b_sizes])
    second = np.arange(len(ends)) >= len(a_sizes)
    order = np.lexsort((second, starts))
    begin, reach, second = starts[order], np.maximum.accumulate(ends[order]), second[order]
    first = np.ones(min(1, len(order)), bool)
    opens = np.concatenate([first, begin[1:] >= reach[:-1]])
    newest = np.concatenate([begin[1:] != begin[:-1], first])  # all tokens that start at this byte are known
    links = np.stack([np.cumsum(~second), np.cumsum(second)], axis=1)[newest] - 1
    return Aligned(order, opens, begin[opens], links, begin[newest])


class Aligner:
    """Encodes and aligns blocks of texts."""

    def __init__(self, a: Side, b: Side) -> None:
        self.sides = a, b
        self.sizes = [np.fromiter(map(len, side.tokens), np.int64) for side in self.sides]
        most = max(map(len, self.sizes))
        # Every id in writing, followed by what can come next: a token of its side, the other side, a group or the end.
        self.names = np.array([b"%d%s" % (i, mark) for i in range(most) for mark in (b",", b"|", b";", b"")]).view(np.uint8).reshape(4 * most, -1)

    def encode(self, texts: list[str | None]) -> list[list[np.ndarray]]:
        """The ids of each text on both sides; none where a text is empty or a side does not give back its bytes."""
        given = [t or "" for t in texts]
        whole = [b" " + t.encode() for t in given]
        found = [side.encode(given) for side in self.sides]
        good = [
            len(text) > 1 and all(b"".join(map(side.tokens.__getitem__, ids[n].tolist())) == text for side, ids in zip(self.sides, found, strict=True))
            for n, text in enumerate(whole)
        ]
        return [[line if ok else line[:0] for line, ok in zip(ids, good, strict=True)] for ids in found]

    def pairs(self, a: np.ndarray, b: np.ndarray, aligned: Aligned) -> np.ndarray:
        """The ids that each link joins, as one number."""
        return (a[aligned.links[:, 0]].astype(np.int64) << SHIFT) | b[aligned.links[:, 1]]

    def groups(self, a: np.ndarray, b: np.ndarray, aligned: Aligned, text_ends: np.ndarray) -> list[str]:
        """Each text's groups in writing: ``a1,a2|b1;a3|b2,b3``."""
        group, second = np.cumsum(aligned.opens) - 1, aligned.order >= len(a)
        # Inside its group, a token of the first tokenizer comes before all of the second's.
        of_group = [np.r_[0, np.cumsum(np.bincount(group[side], minlength=len(aligned.groups)))] for side in (~second, second)]
        ids, mark = np.empty(len(group), np.int64), np.empty(len(group), np.int64)
        for tokens, side, (own, other), shift in ((a, ~second, of_group, 0), (b, second, of_group[::-1], 1)):
            groups = group[side]
            place = np.arange(len(tokens)) + other[groups + shift]
            ids[place] = tokens
            last = np.arange(1, len(tokens) + 1) == own[groups + 1]
            mark[place] = np.where(last, 1 + shift, 0)
        mark[text_ends[text_ends > 0] - 1] = 3
        letters = self.names[4 * ids + mark]
        written = letters[letters > 0].tobytes().decode()
        ends = np.r_[0, np.cumsum((letters > 0).sum(axis=1))][text_ends].tolist()
        return [written[i:j] for i, j in zip([0, *ends[:-1]], ends, strict=True)]


def align_documents(
    docs: DataFrame, tokenizers: tuple[str, str], digest: bool = False, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 1 << 20,
) -> DataFrame:
    """Encode every whole text with two tokenizers and align their tokens.

    ``tokenizers`` are the paths of a byte-level BPE (``tokenizers`` JSON) and
    of a ``sentencepiece`` model, read once by the driver. Returns one row per
    input row, repeated rows included: ``doc_id``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links``, ``n_best`` (links whose pair of ids no other pair
    with the same second id outdoes in the corpus), ``count_sum`` (how often
    the corpus links each link's pair, summed over links) and ``groups``, the
    ids of either side group by group, or with ``digest`` the SHA-256 of that
    in hexadecimal. A text that is NULL or empty, or that a tokenizer does not
    reproduce byte for byte, has no tokens: zeros and ''. Texts are worked on in
    blocks of about ``block_bytes``; a longer one is a block of its own.
    """
    spark = docs.sparkSession
    specs = []
    for path in tokenizers:
        with open(path, "rb") as file:
            specs.append(spark.sparkContext.broadcast(file.read()))
    id_type = docs.schema[id_col].dataType.simpleString()
    per_text = ["n_a", "n_b", "n_groups", "n_links"]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        aligner = Aligner(byte_level(specs[0].value), pieces(specs[1].value))
        for batch in bounded(batches, "text", block_bytes):
            parts = [aligner.encode(part.column("text").to_pylist()) for part in bounded([batch], "text", PART_BYTES)]
            texts = [sum(side, []) for side in zip(*parts, strict=True)]
            a, b = map(np.concatenate, texts)
            sizes = [of[ids] for of, ids in zip(aligner.sizes, (a, b), strict=True)]
            aligned = align(*sizes)
            tokens = [np.fromiter(map(len, side), np.int64) for side in texts]
            text_ends = np.r_[0, np.cumsum(sizes[0])][np.cumsum(tokens[0])]
            counted = [np.diff(np.searchsorted(starts, text_ends), prepend=0) for starts in (aligned.groups, aligned.starts)]
            written = aligner.groups(a, b, aligned, np.cumsum(tokens[0] + tokens[1]))
            if digest:
                written = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in written]
            pairs, of_link, times = np.unique(aligner.pairs(a, b, aligned), return_inverse=True, return_counts=True)
            links = of_link.astype(np.uint16 if len(pairs) <= 1 << 16 else np.uint32)
            whole = pa.array([0, batch.num_rows], pa.int32())
            columns = [pa.ListArray.from_arrays(whole, column) for column in (batch.column("doc_id"), pa.array(written, pa.string()))]
            columns += [list_array(x, [len(x)]) for x in (*tokens, *counted, pairs, times)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([links.tobytes()])], names=["doc_id", "groups", *per_text, "pairs", "times", "links"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    numbers = ", ".join(f"{name} array<long>" for name in (*per_text, "pairs", "times"))
    stored = scratch_path(spark, "aligned-blocks")
    packed = texts.mapInArrow(encode, f"doc_id array<{id_type}>, groups array<string>, {numbers}, links binary")
    packed.withColumn("block", F.monotonically_increasing_id()).write.parquet(stored)
    blocks = spark.read.parquet(stored)

    of_block = blocks.select("block", F.explode(F.arrays_zip("pairs", "times")).alias("of")).select("block", "of.*")
    counts = of_block.groupBy("pairs").agg(F.sum("times").alias("total"))
    second = F.col("pairs").bitwiseAND((1 << SHIFT) - 1)
    highest = counts.groupBy(second.alias("b_id")).agg(F.max("total").alias("highest"))
    judged = counts.withColumn("b_id", second).join(highest, "b_id").select("pairs", "total", (F.col("total") == F.col("highest")).alias("best"))
    answers = (
        of_block.select("block", "pairs").join(judged, "pairs")
        .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("pairs", "total", "best"))).alias("known"))
        .select("block", "known.total", "known.best")
    )

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, groups, *numbers = (batch.column(c)[row].values for c in ("doc_id", "groups", *per_text))
                sums = [np.zeros(len(doc_ids), np.int64)] * 2
                if batch.column("total")[row].is_valid:
                    total, best = (batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in ("total", "best"))
                    links = np.frombuffer(batch.column("links")[row].as_buffer(), np.uint16 if len(total) <= 1 << 16 else np.uint32)
                    ends = np.cumsum(numbers[-1].to_numpy())
                    sums = [np.diff(np.r_[0, np.cumsum(x[links], dtype=np.int64)][ends], prepend=0) for x in (best, total)]
                yield pa.RecordBatch.from_arrays([doc_ids, *numbers, *map(pa.array, sums), groups], names=["doc_id", *per_text, "n_best", "count_sum", "groups"])

    rated = ", ".join(f"{name} long" for name in (*per_text, "n_best", "count_sum"))
    return blocks.drop("pairs", "times").join(answers, "block", "left").mapInArrow(rate, f"doc_id {id_type}, {rated}, groups string")
