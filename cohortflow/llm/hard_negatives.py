"""Mine hard negatives: rows of another label that score almost as high as an anchor's positives.

Each positive asks for the best negatives inside a window of scores below its
own score. The positives' scores, the windows' upper limits, cut the range of
scores into disjoint slots. A single pass keeps the best few negatives of each
slot; the answer of a window is then read from its own slot downwards, so
overlapping windows share the work.

Anchors are compared with all rows in blocks: tasks hold a block of rows and
read the anchors from shared storage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.frames import open_folder, saved_folder

# Components are rounded down to steps of one over this, so that scores are exact integers.
STEPS = 256
ANCHOR_ROWS = 256
# A score and a row's place in its block share one 64-bit key.
_COLUMN_BITS = 14
BLOCK_ROWS = 1 << _COLUMN_BITS
_MAX_SCORE = 1 << (62 - _COLUMN_BITS)
_NOTHING = np.iinfo(np.int64).min

_FOUND = pa.schema([("anchor_id", pa.int64()), ("slot", pa.int32()), ("score", pa.int64()), ("id", pa.int64())])
_FOUND_TYPE = "anchor_id bigint, slot int, score bigint, id bigint"


def usable_rows(vectors: DataFrame, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """``id``, ``label`` and ``vector`` of rows that have all three and whose components are all finite."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
            .select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).alias("label"), vector.alias("vector")))


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows' numbers and vectors in steps, apart for each length of vector."""
    vectors = batch.column("vector")
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        flat = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
        yield rows, np.floor(STEPS * flat).reshape(len(rows), length)


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    limit = np.sqrt((anchors ** 2).sum(axis=1).max(initial=0) * (rows ** 2).sum(axis=1).max(initial=0))
    if limit >= _MAX_SCORE:
        raise ValueError("vectors are too large for exact scores; scale them down first")
    kind = np.float32 if limit < 1 << 23 else np.float64
    return (anchors.astype(kind) @ rows.astype(kind).T).astype(np.int64)


def best(keys: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and key of the ``k`` largest keys in each row, without ``_NOTHING``."""
    top = np.partition(keys, keys.shape[1] - k, axis=1)[:, -k:] if keys.shape[1] > k else keys
    row, column = np.nonzero(top != _NOTHING)
    return row, top[row, column]


def _against_anchors(rows: DataFrame, folder: str, k: int,
                     slots: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Iterator[np.ndarray]]) -> DataFrame:
    """The ``k`` best rows for every anchor stored in ``folder`` and each of its slots.

    ``slots`` takes anchors, their scores with a block of rows, and whether the
    labels are equal; it yields a mask per slot. Equal scores are ordered by id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        parts = [f.path for f in files.get_file_info(fs.FileSelector(path)) if f.path.endswith(".parquet")]
        for block in _blocks(batches):
            ids, labels = block.column("id").to_numpy(), block.column("label")
            for part in parts:
                with files.open_input_file(part) as source:
                    for anchors in pq.ParquetFile(source).iter_batches(ANCHOR_ROWS):
                        yield from compare(anchors, block, ids, labels)

    def compare(anchors: pa.RecordBatch, block: pa.RecordBatch, ids: np.ndarray, labels: pa.Array) -> Iterator[pa.RecordBatch]:
        codes = pa.chunked_array([anchors.column("label"), labels]).combine_chunks().dictionary_encode().indices.to_numpy()
        names = anchors.column("id").to_numpy()
        for a, left in _matrices(anchors):
            for b, right in _matrices(block):
                if left.shape[1] != right.shape[1]:
                    continue
                found = scores(left, right)
                same = codes[a][:, None] == codes[len(names) + b]
                other = names[a][:, None] != ids[b]
                # Rows are sorted by id, so of equal scores the first column has the larger key.
                keys = (found << _COLUMN_BITS) + (BLOCK_ROWS - 1 - np.arange(len(b)))
                for slot, mask in enumerate(slots(anchors.take(pa.array(a)), found, same)):
                    row, key = best(np.where(mask & other, keys, _NOTHING), k)
                    column = BLOCK_ROWS - 1 - (key & (BLOCK_ROWS - 1))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names[a][row]), pa.array(np.full(len(row), slot, np.int32)), pa.array(key >> _COLUMN_BITS),
                         pa.array(ids[b][column])], schema=_FOUND)

    found = rows.mapInArrow(run, _FOUND_TYPE)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return (found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
            .groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "id"))).alias("found")))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of at most ``BLOCK_ROWS`` rows, each sorted by id."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while len(batch):
            room = BLOCK_ROWS - sum(map(len, held))
            held.append(batch.slice(0, room))
            batch = batch.slice(room)
            if len(held[-1]) == room:
                yield _sorted(held)
                held = []
    if held:
        yield _sorted(held)


def _sorted(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).sort_by("id").combine_chunks().to_batches()[0]


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", n_positives: int = 5, n_negatives: int = 5,
                   min_percent: int = 80) -> DataFrame:
    """The best rows of another label for each positive of each anchor.

    A row's score is the inner product with the anchor after both are rounded
    down to steps of 1/256, in squares of such a step; higher scores come
    first, ties by smaller id. An anchor's positives are its first
    ``n_positives`` rows of the same label. For each, the result has the first
    ``n_negatives`` rows of other labels that score at most as much as the
    positive and at least ``min_percent`` hundredths of it: ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows with a null id or label, or a vector that is null or has a null or
    non-finite component, take no part. Vectors of different lengths are not
    compared, and rows that repeat an anchor's id are none of its partners. Of
    other repeated rows each counts.
    """
    rows = usable_rows(vectors, id_col, label_col, vector_col)
    anchors, folder = saved_folder(vectors.where(is_anchor).transform(usable_rows, id_col, label_col, vector_col), "anchors")

    def same_label(anchors: pa.RecordBatch, found: np.ndarray, same: np.ndarray) -> Iterator[np.ndarray]:
        yield same

    positives = _against_anchors(rows, folder, n_positives, same_label).withColumnRenamed("found", "positives")
    judged, folder = saved_folder(anchors.dropDuplicates(["id"]).join(positives, F.col("id") == F.col("anchor_id")), "positives")

    def windows(anchors: pa.RecordBatch, found: np.ndarray, same: np.ndarray) -> Iterator[np.ndarray]:
        lists = anchors.column("positives")
        sizes = lists.value_lengths().to_numpy()
        upper = np.full((len(sizes), n_positives + 1), _NOTHING)
        upper[np.arange(n_positives + 1) < sizes[:, None]] = -lists.flatten().field("below").to_numpy()
        for slot in range(n_positives):
            top, next_top = upper[:, slot, None], upper[:, slot + 1, None]
            low = np.where(top == _NOTHING, 0, -(-min_percent * top // 100))
            yield ~same & (found <= top) & (found > next_top) & (found >= low)

    negatives = _against_anchors(rows, folder, n_negatives, windows)
    positive = F.col("positive")
    fits = F.filter("found", lambda n: (n["below"] >= positive["below"]) & (100 * n["below"] <= min_percent * positive["below"]))
    return (judged.select("anchor_id", F.explode("positives").alias("positive")).join(negatives, "anchor_id")
            .select("anchor_id", "positive", F.posexplode(F.slice(fits, 1, n_negatives)).alias("place", "negative"))
            .select("anchor_id", positive["id"].alias("positive_id"), (F.col("place") + 1).alias("rank"),
                    F.col("negative.id").alias("negative_id"), (-positive["below"]).alias("positive_score"),
                    (-F.col("negative.below")).alias("negative_score")))
