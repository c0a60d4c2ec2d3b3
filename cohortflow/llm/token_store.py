"""Store token ids of documents in binary shards with keyed access.

A store is a folder of shards and a manifest. Documents lie in the order of
their keys, so a shard covers a range of keys. A shard has two files:

``<name>.bin``  the ids of its documents one after another, as little-endian
                unsigned integers, without header or separators; they have 16
                bits if the vocabulary allows it, else 32;
``<name>.npz``  its index: a minimal perfect hash over the keys, and per slot a
                fingerprint of the key, the first document with that key and
                how many there are; ``offsets`` has each document's first id.

The manifest, a Parquet table written by Spark, has a row per shard with its
name, first and last key, and size. Files of failed or repeated tasks are not
in the manifest and are never read.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortflow.llm.frames import open_folder, shared_folder
from cohortflow.llm.perfect_hash import PerfectHash
from cohortflow.llm.tokenizer import shared_definition, worker_encoder
from cohortflow.llm.words import mix

SHARD_IDS = 64 << 20
# Documents that lie this close together are read at once, up to so many bytes.
NEAR_BYTES = 1 << 16
READ_BYTES = 8 << 20
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

_MANIFEST = "shard string, first_key bigint, last_key bigint, n_docs bigint, n_ids bigint, id_bytes int"


class _Shard:
    """One shard while it is written."""

    def __init__(self, folder: str, id_bytes: int):
        self.id_bytes = id_bytes
        self.files, self.path = open_folder(folder)
        self.files.create_dir(self.path, recursive=True)
        self.name = f"shard-{uuid.uuid4().hex}"
        self.out = self.files.open_output_stream(f"{self.path}/{self.name}.bin")
        self.keys: list[int] = []
        self.sizes: list[int] = []
        self.ids = 0

    def add(self, key: int, ids: np.ndarray) -> None:
        self.out.write(ids.astype(f"<u{self.id_bytes}").tobytes())
        self.keys.append(key)
        self.sizes.append(len(ids))
        self.ids += len(ids)

    def close(self) -> tuple[str, int, int, int, int, int]:
        self.out.close()
        keys, first, copies = np.unique(np.array(self.keys, np.int64), return_index=True, return_counts=True)
        hashes = keys.view(np.uint64)
        index = PerfectHash.build(hashes)
        slots = index.slots(hashes)
        fingerprints, starts, counts = np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        fingerprints[slots], starts[slots], counts[slots] = fingerprint(hashes), first, copies
        with self.files.open_output_stream(f"{self.path}/{self.name}.npz") as out:
            np.savez(out, sizes=index.sizes, bits=index.bits, rank=index.rank, fingerprints=fingerprints, first=starts,
                     copies=counts, offsets=np.concatenate(([0], np.cumsum(self.sizes, dtype=np.int64))))
        return self.name, self.keys[0], self.keys[-1], len(self.keys), self.ids, self.id_bytes


def fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys) >> np.uint64(32)).astype(np.uint32)


def write_store(docs: DataFrame, folder: str, definition: str, key_col: str = "doc_id", text_col: str = "text",
                end_id: int | None = END_ID) -> None:
    """Encode every text and write it to a new store in ``folder``.

    ``definition`` is the tokenizer's JSON. ``end_id`` is appended to each
    document. A null text has no ids of its own. Keys are integers; rows
    without a key raise an error, rows that repeat a key are all kept, in the
    order of a hash of their texts. An empty table gives a store without shards.
    """
    known = shared_definition(definition)
    id_bytes = 2 if max(Tokenizer.from_str(definition).get_vocab_size(), (end_id or 0) + 1) <= 1 << 16 else 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, made = worker_encoder(known), None, []
        end = np.array([] if end_id is None else [end_id], np.uint32)
        for batch in batches:
            texts = (text.as_py() or "" for text in batch.column(1))
            for key, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts), strict=True):
                if key is None:
                    raise ValueError("a document without a key can't be stored")
                shard = shard or _Shard(folder, id_bytes)
                shard.add(key, np.concatenate((ids, end)))
                if shard.ids >= SHARD_IDS:
                    made.append(shard.close())
                    shard = None
        if shard:
            made.append(shard.close())
        if made:
            columns = [pa.array(c) for c in zip(*made, strict=True)]
            yield pa.RecordBatch.from_arrays([*columns[:-1], columns[-1].cast(pa.int32())],
                                             names=["shard", "first_key", "last_key", "n_docs", "n_ids", "id_bytes"])

    order = [F.col("key"), F.xxhash64("text")]
    (docs.select(F.col(key_col).cast("bigint").alias("key"), F.col(text_col).alias("text"))
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(run, _MANIFEST).write.parquet(f"{folder}/manifest"))


def find(folder: str, shard: str, keys: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """For each stored document with one of ``keys``: the key's place in ``keys``, first id and end in the shard."""
    files, path = open_folder(folder)
    with files.open_input_file(f"{path}/{shard}.npz") as source:
        parts = dict(np.load(source))
    index = PerfectHash(parts["sizes"], parts["bits"], parts["rank"])
    slots = index.slots(keys.view(np.uint64))
    hit = np.flatnonzero(slots >= 0)
    hit = hit[parts["fingerprints"][slots[hit]] == fingerprint(keys[hit].view(np.uint64))]
    for i in hit.tolist():
        first = int(parts["first"][slots[i]])
        for doc in range(first, first + int(parts["copies"][slots[i]])):
            yield i, int(parts["offsets"][doc]), int(parts["offsets"][doc + 1])


def together(places: Iterable[tuple[int, int, int]], width: int) -> Iterator[list[tuple[int, int, int]]]:
    """Stored documents in the order of their places, grouped so that each group takes one read."""
    group: list[tuple[int, int, int]] = []
    for place in sorted(places, key=lambda p: p[1:]):
        if group and (width * (place[1] - group[-1][2]) > NEAR_BYTES or width * (place[2] - group[0][1]) > READ_BYTES):
            yield group
            group = []
        group.append(place)
    if group:
        yield group


def read_documents(keys: DataFrame, folder: str, take: Callable[[np.ndarray], int], key_col: str = "doc_id") -> DataFrame:
    """Look up documents by key: (key, ``start``, ``n_tokens``, ``value``), one row per stored document.

    ``start`` counts all ids stored before the document, and ``value`` is what
    ``take`` makes of its ids. Keys that are not stored give no row. Keys are
    cut into as many ranges as the store has shards, so that there are more
    tasks the more ids are stored.
    """
    spark = keys.sparkSession
    # One row per shard, each of up to SHARD_IDS ids or one task's documents.
    shards = sorted(map(tuple, spark.read.parquet(f"{folder}/manifest").collect()), key=lambda s: (s[1], s[2], s[0]))
    names, widths = [s[0] for s in shards], [s[5] for s in shards]
    first, last = (np.array([s[i] for s in shards], np.int64) for i in (1, 2))
    base = np.concatenate(([0], np.cumsum([s[4] for s in shards], dtype=np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        for batch in batches:
            wanted = np.unique(batch.column(0).to_numpy(zero_copy_only=False))
            if not len(wanted) or not names:
                continue
            low, high = np.searchsorted(last, wanted[0]), np.searchsorted(first, wanted[-1], "right")
            for i in range(low, high):
                near = wanted[(wanted >= first[i]) & (wanted <= last[i])]
                rows, width = [], widths[i]
                with files.open_input_file(f"{path}/{names[i]}.bin") as source:
                    for group in together(find(folder, names[i], near), width):
                        first_id = group[0][1]
                        data = source.read_at(width * (group[-1][2] - first_id), width * first_id)
                        for k, start, end in group:
                            ids = np.frombuffer(data, f"<u{width}", end - start, width * (start - first_id))
                            rows.append((int(near[k]), int(base[i]) + start, end - start, take(ids)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                                                     names=["key", "start", "n_tokens", "value"])

    return (keys.select(F.col(key_col).cast("bigint").alias("key")).where("key is not null").distinct()
            .repartitionByRange(max(len(shards), 1), "key").sortWithinPartitions("key")
            .mapInArrow(run, "key bigint, start bigint, n_tokens bigint, value bigint")
            .withColumnRenamed("key", key_col))


def checksum(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and store all documents, then look each one up: its place, length and checksum."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as source:
        definition = source.read()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = shared_folder(spark, "token-store")
    write_store(docs, folder, definition)
    return read_documents(docs, folder, checksum).withColumnRenamed("value", "ids_crc32")
