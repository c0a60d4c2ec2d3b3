"""Archive pages as WARC files and audit replicas of an archive.

An archive is a folder of ``.warc.gz`` files, each record a gzip member of its
own, and a Parquet index with every record's place. For an audit, each replica's
stored bytes are hashed record by record. The records of each file form a hash
tree over ordered ranges of offsets. Two replicas are compared from the files'
roots down: only ranges that differ are opened, until single records remain.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.frames import open_folder, saved

FILE_BYTES = 1 << 30
BATCH_BYTES = 8 << 20
# Offsets of a range agree but for their last bits: 1 MiB, 64 MiB, 4 GiB, the file.
RANGE_BITS = (20, 26, 32, 62)

_INDEX = "file string, offset bigint, length bigint"


def record(url: str, payload: bytes) -> bytes:
    """A WARC resource record. Its id follows from URL and payload, so a repeated task writes the same bytes."""
    digest = hashlib.sha256(payload).hexdigest()
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{url} {digest}")
    target = "".join(c for c in url if c.isprintable())
    head = ("WARC/1.1\r\nWARC-Type: resource\r\n"
            f"WARC-Record-ID: <urn:uuid:{name}>\r\nWARC-Target-URI: {target}\r\n"
            "WARC-Date: 1970-01-01T00:00:00Z\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"WARC-Payload-Digest: sha256:{digest}\r\nContent-Length: {len(payload)}\r\n\r\n")
    return head.encode() + payload + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one uncompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> DataFrame:
    """Write all pages to ``folder`` and return the index: ``id``, ``file``, ``offset``, ``length``.

    Null URLs and pages are written as empty ones. Files left by failed tasks
    are not in the index.
    """
    kind = pages.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        files.create_dir(path, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            names, offsets, lengths = [], [], []
            for url, html in zip(batch.column(1), batch.column(2), strict=True):
                if out is None:
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{path}/{name}", compression=None)
                member = gzip.compress(record(url.as_py() or "", (html.as_py() or "").encode()), 1, mtime=0)
                out.write(member)
                names.append(name)
                offsets.append(offset)
                lengths.append(len(member))
                offset += len(member)
                if offset >= FILE_BYTES:
                    out.close()
                    out = None
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(offsets, pa.int64()),
                                              pa.array(lengths, pa.int64())], names=["id", "file", "offset", "length"])
        if out is not None:
            out.close()

    return saved(pages.select(id_col, url_col, html_col).mapInArrow(run, f"id {kind}, {_INDEX}"), "warc-index")


def read_payloads(index: DataFrame, folder: str) -> DataFrame:
    """``url`` and ``payload`` of the records that ``index`` names, with their place."""
    schema = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("url", pa.string()),
                        ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for place, data in _stored(batches, folder):
            fields, payload = parse_record(gzip.decompress(data))
            rows.append({**place, "url": fields["WARC-Target-URI"], "payload": payload})
            size += len(payload) + 1_000
            if size >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return index.select("file", "offset", "length").mapInArrow(run, f"{_INDEX}, url string, payload binary")


def _stored(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[tuple[dict, bytes]]:
    """Place and stored bytes of each record; a record that is gone or cut short gives what is left of it.

    A place of negative length stands for all that follows, and gives its size in words.
    """
    files, path = open_folder(folder)
    name, source, size = None, None, 0
    for batch in batches:
        for place in batch.to_pylist():
            if place["file"] != name:
                name = place["file"]
                size = files.get_file_info(f"{path}/{name}").size or 0
                source = files.open_input_file(f"{path}/{name}") if size else None
            left = max(0, size - place["offset"])
            if place["length"] < 0:
                yield place, f"{left} more bytes".encode()
            else:
                left = min(left, place["length"])
                yield place, source.read_at(left, place["offset"]) if left else b""


def record_digests(index: DataFrame, folder: str) -> DataFrame:
    """SHA-256 of every record's bytes as a replica stores them: ``file``, ``offset``, ``digest``.

    Each file has one more row, behind its last record, for the number of bytes that follow.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for place, data in _stored(batches, folder):
            rows.append((place["file"], place["offset"], hashlib.sha256(data).hexdigest()))
            if len(rows) == 10_000:
                yield _digests(rows)
                rows = []
        if rows:
            yield _digests(rows)

    ends = index.groupBy("file").agg(F.max(F.col("offset") + F.col("length")).alias("offset"), F.lit(-1).cast("long").alias("length"))
    places = index.select("file", "offset", "length").unionByName(ends)
    return saved(places.mapInArrow(run, "file string, offset bigint, digest string"), "warc-digests")


def _digests(rows: list[tuple[str, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["file", "offset", "digest"])


def _range(bits: int) -> Column:
    return F.shiftright("offset", bits)


def hash_tree(digests: DataFrame) -> list[DataFrame]:
    """The tree's levels from single ranges up to whole files: ``file``, ``offset``, ``digest``.

    A range is hashed from its parts in order of offset, and stands under its first possible offset.
    """
    levels, below = [], digests
    for bits in RANGE_BITS:
        parts = F.sort_array(F.collect_list(F.struct("offset", "digest")))
        text = F.array_join(F.transform(parts, lambda p: F.concat_ws(" ", p["offset"].cast("string"), p["digest"])), "\n")
        below = (below.groupBy("file", _range(bits).alias("range")).agg(F.sha2(text, 256).alias("digest"))
                 .select("file", F.shiftleft("range", bits).alias("offset"), "digest"))
        below = saved(below, "warc-tree")
        levels.append(below)
    return levels


def damaged_records(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records whose bytes differ between two replicas.

    Takes the replicas' ``record_digests`` and returns ``file``, ``offset``,
    ``first_digest`` and ``second_digest``; a digest is null where the replica
    has no such record. Bytes added to a file's end show as a record behind
    its last one. Equal replicas give no rows.
    """
    trees = [[digests, *hash_tree(digests)] for digests in (first, second)]
    suspects = None
    for level in range(len(RANGE_BITS), -1, -1):
        a, b = (tree[level] for tree in trees)
        if suspects is not None:
            bits = RANGE_BITS[level]
            a, b = (side.withColumn("above", F.shiftleft(_range(bits), bits))
                    .join(suspects.withColumnRenamed("offset", "above"), ["file", "above"], "left_semi").drop("above")
                    for side in (a, b))
        differ = saved(a.withColumnRenamed("digest", "first_digest")
                       .join(b.withColumnRenamed("digest", "second_digest"), ["file", "offset"], "full")
                       .where(~F.col("first_digest").eqNullSafe(F.col("second_digest"))), "warc-suspects")
        suspects = differ.select("file", "offset")
    return differ
