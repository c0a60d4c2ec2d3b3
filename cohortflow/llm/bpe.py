"""Byte-level BPE: texts to token ids and back.

A text is cut by the vocabulary's split pattern. Each piece is looked up in
two tiers: a minimal perfect hash over the vocabulary answers pieces that are
tokens themselves; any other piece starts as single bytes in a linked list, and
a heap yields the adjacent pair with the lowest rank until no pair is a token.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.perfect_hash import PerfectHash

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Unicode white space. No piece of the split pattern spans a character other
# than white space and white space after it, so a text may first be cut here.
_BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNKS = re.compile(f" ?[^{_BLANK}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+")

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
MAX_VOCABULARY_BYTES = 64 << 20
KNOWN_WORDS = 400_000
GROUP_CHARS = 1 << 20


@dataclass
class Vocabulary:
    """Token bytes by id, and a perfect hash from the bytes to the id."""

    tokens: list[bytes]
    index: PerfectHash
    ids: np.ndarray

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a rank file: one base64 token and its id per line, ids from 0 without a gap."""
        if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        tokens = sorted(ranks, key=ranks.__getitem__)
        if [ranks[t] for t in tokens] != list(range(len(tokens))):
            raise ValueError(f"{path} has gaps or repeats among its ids")
        return cls.of(tokens)

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        """The vocabulary of these tokens, in the order of their ids."""
        keys = _keys(tokens)
        index = PerfectHash.build(keys)
        ids = np.zeros(len(tokens), np.int32)
        ids[index.slots(keys)] = np.arange(len(tokens))
        return cls(tokens, index, ids)

    def lookup(self, pieces: list[bytes]) -> list[int]:
        """Id of each piece that is a token as a whole, -1 for the others."""
        slots = self.index.slots(_keys(pieces))
        return [i if slot >= 0 and self.tokens[i] == piece else -1
                for piece, slot, i in zip(pieces, slots.tolist(), self.ids[slots].tolist(), strict=True)]

    @cached_property
    def encoder(self) -> Encoder:
        """An encoder that later tasks of the same worker process go on using, with the words it knows."""
        return Encoder(self)

    def pairs(self) -> dict[int, int]:
        """Id of the joined token for every two tokens that together are one; key ``left << 32 | right``."""
        ids = {token: i for i, token in enumerate(self.tokens)}
        return {ids[token[:cut]] << 32 | ids[token[cut:]]: i for i, token in enumerate(self.tokens)
                for cut in range(1, len(token)) if token[:cut] in ids and token[cut:] in ids}


def load_vocabulary(folder: str | None = None) -> Vocabulary:
    """The multilingual byte-level vocabulary in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return Vocabulary.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def _keys(pieces: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64, len(pieces))


class Encoder:
    """Encodes texts with one vocabulary.

    Remembers the ids of the last ``KNOWN_WORDS`` different words at most, beside those of the current megabyte.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pairs = vocabulary.pairs()
        self.bytes = vocabulary.lookup([bytes([b]) for b in range(256)])
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Ids of each text; new words are looked up together for about a megabyte of texts."""
        group, size = [], 0
        for text in texts:
            group.append(_CHUNKS.findall(text))
            size += len(text)
            if size >= GROUP_CHARS:
                yield from self._encode(group)
                group, size = [], 0
        yield from self._encode(group)

    def _encode(self, group: list[list[str]]) -> Iterator[np.ndarray]:
        wanted = set().union(*group)
        new = {word for word in wanted if word not in self.known}
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known, new = {}, wanted
        self._learn(new)
        for chunks in group:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), "<i4")

    def _learn(self, chunks: Iterable[str]) -> None:
        # Letters after at most one space are one piece.
        cut = {chunk: [chunk] if chunk.isalpha() or (chunk[0] == " " and chunk[1:].isalpha()) else self.pieces(chunk)
               for chunk in chunks}
        pieces = list({p for found in cut.values() for p in found if p not in self.known})
        data = [p.encode() for p in pieces]
        for piece, raw, token in zip(pieces, data, self.vocabulary.lookup(data), strict=True):
            self.known[piece] = pack("<i", token) if token >= 0 else pack(f"<{len(m := self.merge(raw))}i", *m)
        for chunk, found in cut.items():
            if len(found) > 1:
                self.known[chunk] = b"".join(map(self.known.__getitem__, found))

    def merge(self, piece: bytes) -> list[int]:
        """Join the pair of lowest id, the leftmost of equals, until no pair is a token.

        The heap holds ``id << shift | position``; an entry counts only while
        ``joined`` still has that id for the pair at that position.
        """
        joins, end = self.pairs.get, len(piece)
        shift = end.bit_length()
        here = (1 << shift) - 1
        ids = [self.bytes[b] for b in piece]
        after, before = list(range(1, end + 1)), list(range(-1, end))
        joined = [joins(a << 32 | b, -1) for a, b in pairwise(ids)]
        joined.append(-1)
        heap = [pair << shift | i for i, pair in enumerate(joined) if pair >= 0]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            i, token = entry & here, entry >> shift
            if joined[i] != token:
                continue
            gone = after[i]
            right = after[i] = after[gone]
            before[right] = i
            ids[i] = token
            joined[gone] = joined[i] = -1
            if right < end and (pair := joins(token << 32 | ids[right], -1)) >= 0:
                joined[i] = pair
                heappush(heap, pair << shift | i)
            if i:
                left = before[i]
                pair = joined[left] = joins(ids[left] << 32 | token, -1)
                if pair >= 0:
                    heappush(heap, pair << shift | left)
        out, i = [], 0
        while i < end:
            out.append(ids[i])
            i = after[i]
        return out


def _tokens(vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes in one array, and where each token begins."""
    return (np.frombuffer(b"".join(vocabulary.tokens), np.uint8),
            np.concatenate(([0], np.cumsum([len(t) for t in vocabulary.tokens]))))


def id_lists(texts: Iterable[str | None], encoder: Encoder) -> pa.Array:
    """One list of ids per text; a null text has no ids."""
    ids = list(encoder.encode(text or "" for text in texts))
    bounds = np.concatenate(([0], np.cumsum([len(i) for i in ids]))).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, np.concatenate(ids) if ids else np.zeros(0, np.int32))


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Token ids of a text column, as ``array<int>``; null and empty texts give an empty array."""
    known = shared(vocabulary)

    @F.arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = worker_vocabulary(known).encoder
        for texts in batches:
            yield id_lists((t.as_py() for t in texts), encoder)

    return run(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes that a column of token ids stands for; null for null, an error for unknown ids."""
    known = shared(vocabulary)

    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        data, starts = _tokens(worker_vocabulary(known))
        for lists in batches:
            yield pa.array([None if x.values is None else _join(x.values.to_numpy(zero_copy_only=False), data, starts)
                            for x in lists], pa.binary())

    return run(ids)


def _join(ids: np.ndarray, data: np.ndarray, starts: np.ndarray) -> bytes:
    if not len(ids):
        return b""
    if ids.min() < 0 or ids.max() >= len(starts) - 1:
        raise ValueError("a token id is outside the vocabulary")
    sizes = starts[ids + 1] - starts[ids]
    ends = np.cumsum(sizes)
    return data[np.arange(ends[-1]) + np.repeat(starts[ids] - (ends - sizes), sizes)].tobytes()


def shared(vocabulary: Vocabulary) -> Broadcast[dict]:
    """Send the vocabulary's plain tokens to each executor once; their file's size is bounded when it is read."""
    return SparkSession.active().sparkContext.broadcast({"tokens": vocabulary.tokens})


def worker_vocabulary(known: Broadcast[dict]) -> Vocabulary:
    """The vocabulary as this worker process made it, kept with its encoder for later tasks."""
    if "vocabulary" not in known.value:
        known.value["vocabulary"] = Vocabulary.of(known.value["tokens"])
    return known.value["vocabulary"]


def with_token_ids(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text",
                   ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each whole text; a column already named ``ids_col`` is replaced."""
    return docs.withColumn(ids_col, encode(F.col(text_col), vocabulary))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and digests of every document's token ids and of the text they decode to."""
    vocabulary = load_vocabulary()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    tokens = with_token_ids(docs, vocabulary)
    return tokens.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("token_ids"), vocabulary), 256).alias("decoded_sha256"))
