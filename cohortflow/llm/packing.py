"""Pack documents into training sequences of equal length with next to no padding.

Documents are packed in groups, as they come. Full windows are cut off long
documents; what is left is spread over the group's windows by multiway
differencing (Karmarkar and Karp): of all partial partitions, the two with the
largest differences between their windows are merged with opposing imbalances,
until one is left, whose windows are nearly equal. If one exceeds the capacity,
the number of windows rises. The small gaps are then filled with pieces of the
documents that follow.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from heapq import heapify, heappop, heapreplace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.tokenizer import shared_definition, worker_encoder

SEQUENCE_TOKENS = 2048
GROUP_WINDOWS = 64
# The part of a group's room that is left for filling gaps.
SPARE = 1 / 12
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 1

_SCHEMA = pa.schema([("sequence_id", pa.int64()), ("offset", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                     ("doc_tokens", pa.int64()), ("ids", pa.binary())])
_TYPE = "sequence_id bigint, offset bigint, start bigint, length bigint, doc_tokens bigint, ids binary"


@dataclass(frozen=True)
class Piece:
    """Consecutive ids of document number ``doc``, from its id number ``start`` on."""

    doc: int
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, size: int) -> tuple[Piece, Piece]:
        return replace(self, ids=self.ids[:size]), replace(self, ids=self.ids[size:], start=self.start + size)


def spread(sizes: list[int], windows: int) -> list[list[int]]:
    """Items of the given sizes in ``windows`` lists of nearly equal totals."""
    empty = [(0, [])] * (windows - 1)
    # Each partial partition lists its windows' totals and items from the smallest to the largest.
    heap = [(-size, i, [*empty, (size, [i])]) for i, size in enumerate(sizes)]
    heapify(heap)
    while len(heap) > 1:
        _, _, a = heappop(heap)
        _, i, b = heap[0]
        merged = sorted(((x + y, p + q) for (x, p), (y, q) in zip(a, reversed(b), strict=True)), key=lambda window: window[0])
        heapreplace(heap, (merged[0][0] - merged[-1][0], i, merged))
    return [items for _, items in heap[0][2]] if heap else []


def _take(pieces: deque[Piece], size: int) -> list[Piece]:
    """Remove up to ``size`` ids from the front, cutting the last piece."""
    taken = []
    while size and pieces:
        piece = pieces.popleft()
        if len(piece.ids) > size:
            piece, rest = piece.cut(size)
            pieces.appendleft(rest)
        taken.append(piece)
        size -= len(piece.ids)
    return taken


def _balanced(pieces: deque[Piece], windows: int, size: int) -> Iterator[list[Piece]]:
    """At least ``windows`` sequences, taken from the front of ``pieces``; what they don't need stays there."""
    body, room = [], int(windows * size * (1 - SPARE))
    while pieces and len(pieces[0].ids) <= room:
        body.append(pieces.popleft())
        room -= len(body[-1].ids)
    sizes = [len(piece.ids) for piece in body]
    for number in count(windows):
        found = spread(sizes, number) or [[]] * number
        totals = [sum(sizes[i] for i in items) for items in found]
        if max(totals) <= size:
            break
    for items, total in zip(found, totals, strict=True):
        yield [body[i] for i in items] + _take(pieces, size - total)


def sequences(docs: Iterable[tuple[int, np.ndarray]], size: int = SEQUENCE_TOKENS,
              windows: int = GROUP_WINDOWS) -> Iterator[list[Piece]]:
    """All ids of ``docs`` in sequences of ``size`` ids.

    The last few ids, too few for a sequence, go in ones as long as a power of
    two, which need no padding either.
    """
    held: deque[Piece] = deque()
    total = 0
    for doc, ids in docs:
        rest = Piece(doc, 0, ids, len(ids))
        while len(rest.ids) >= size:
            full, rest = rest.cut(size)
            yield [full]
        if len(rest.ids):
            held.append(rest)
            total += len(rest.ids)
        if total >= (windows + 1) * size:
            yield from _balanced(held, windows, size)
            total = sum(len(piece.ids) for piece in held)
    if total >= size:
        yield from filter(None, _balanced(held, total // size, size))
    left = sum(len(piece.ids) for piece in held)
    while left:
        power = min(size, 1 << left.bit_length() - 1)
        yield _take(held, power)
        left -= power


def pack(docs: DataFrame, definition: str, text_col: str = "text", end_id: int | None = END_ID,
         size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode all texts and pack their ids: one row per piece, with the document's other columns.

    ``definition`` is the tokenizer's JSON. ``end_id`` is appended to each
    document; a null text has no ids of its own. A piece lies in sequence
    ``sequence_id`` from ``offset`` on, has ``length`` ids from the document's
    id number ``start`` on, and holds them in ``ids`` as little-endian unsigned
    32-bit integers; ``doc_tokens`` counts the whole document. Columns with
    these names are replaced. Sequences hold documents of one partition, in the
    order of ``docs``, and fill up but for a few per partition. A document
    without ids has no piece.
    """
    known = shared_definition(definition)
    kept = docs.drop(text_col, *_SCHEMA.names)
    has_others, keep = bool(kept.columns), [F.col(f"`{c}`") for c in kept.columns]
    end = [] if end_id is None else [end_id]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first = worker_encoder(known), TaskContext.get().partitionId() << 33
        others: dict[int, pa.RecordBatch] = {}
        unplaced: dict[int, int] = {}

        def encoded() -> Iterator[tuple[int, np.ndarray]]:
            number = count()
            for batch in batches:
                texts = (text.as_py() or "" for text in batch.column(0))
                for row, ids in enumerate(encoder.encode(texts)):
                    doc = next(number)
                    ids = np.append(ids, np.array(end, np.uint32)).astype("<u4", copy=False)
                    if len(ids):
                        others[doc], unplaced[doc] = batch.slice(row, 1).select(range(1, batch.num_columns)), len(ids)
                    yield doc, ids

        rows, carried, waiting = [], [], 0
        for sequence, pieces in enumerate(sequences(encoded(), size), first):
            offset = 0
            for piece in pieces:
                n = len(piece.ids)
                rows.append((sequence, offset, piece.start, n, piece.doc_tokens, piece.ids.tobytes()))
                carried.append(others[piece.doc])
                offset += n
                unplaced[piece.doc] -= n
                if not unplaced[piece.doc]:
                    del others[piece.doc], unplaced[piece.doc]
            waiting += offset
            if waiting >= 1 << 20:
                yield joined(rows, carried)
                rows, carried, waiting = [], [], 0
        if rows:
            yield joined(rows, carried)

    def joined(rows: list[tuple], carried: list[pa.RecordBatch]) -> pa.RecordBatch:
        made = [pa.array(c, field.type) for c, field in zip(zip(*rows, strict=True), _SCHEMA, strict=True)]
        columns = pa.Table.from_batches(carried).combine_chunks().to_batches()[0] if has_others else None
        return pa.RecordBatch.from_arrays([*(columns.columns if columns else ()), *made],
                                          names=[*(columns.schema.names if columns else ()), *_SCHEMA.names])

    kinds = "".join(f"`{field.name}` {field.dataType.simpleString()}, " for field in kept.schema)
    return docs.select(F.col(text_col), *keep).mapInArrow(run, f"{kinds}{_TYPE}")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as source:
        definition = source.read()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return pack(docs, definition).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                                         "sequence_id", "offset")
