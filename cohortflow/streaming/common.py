"""Shared pieces of the streaming jobs: sources, batch logs and runs."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortflow.session import held
from cohortflow.sources.catalog import (drop_table, replace_partitions, save_table, set_table_property, table_properties,
                                        upsert_latest)
from cohortflow.sources.tables import SCHEMAS

# Events may arrive up to 21 days after their event time; 30 days of
# lateness are accepted before a row counts as too late.
ACCEPTED_LATENESS = "30 days"


def read_stream(spark: SparkSession, source_dir: str, table: str,
                files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``source_dir`` in arrival order."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def with_event_time(events: DataFrame, column: str = "event_ts") -> DataFrame:
    """Rows with a known event time, with ``__et`` as a watermarked timestamp."""
    return (events.where(F.col(column).isNotNull())
            .withColumn("__et", F.col(column).cast("timestamp"))
            .withWatermark("__et", ACCEPTED_LATENESS))


def batch_log_writer(log_dir: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch to ``log_dir/batch_id=N``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch) if prepare else batch
        out.write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}")
    return write


def read_log(spark: SparkSession, log_dir: str, schema: str) -> DataFrame:
    """All batches written to ``log_dir``, with their ``batch_id``; none if there has been no batch yet."""
    columns = f"{schema}, batch_id BIGINT"
    try:
        return spark.read.schema(columns).parquet(log_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], columns)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to finish, re-raising errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Marks tables that a stream made.
_FOLDED = "cohortflow.folded."
MADE_BY_STREAM = {f"{_FOLDED}by": "stream"}


def _folded_key(log_dir: str) -> str:
    """Table property holding the last batch of ``log_dir`` folded into a table."""
    return _FOLDED + hashlib.sha1(log_dir.encode()).hexdigest()[:12]


def folded_through(spark: SparkSession, table: str, log_dir: str, derived: Sequence[str] = ()) -> int:
    """The last batch of ``log_dir`` that ``table`` holds, -1 for none.

    Batch numbers mean something within one log only. A table without a mark
    of this log that another stream made is dropped, with the ``derived``
    tables, to be rebuilt from this log alone. Tables that no stream made are
    never dropped: they raise ``ValueError``.
    """
    marks = {name: table_properties(spark, name) for name in (table, *derived) if spark.catalog.tableExists(name)}
    if mark := marks.get(table, {}).get(_folded_key(log_dir)):
        return int(mark)
    for name, found in marks.items():
        if not any(key.startswith(_FOLDED) for key in found):
            raise ValueError(f"table {name} was not made by a stream; choose another name for the stream's table")
    for name in marks:
        drop_table(spark, name)
    return -1


def fold_log(spark: SparkSession, log_dir: str, schema: str, table: str, keys: list[str],
             partition_col: str, derived: Sequence[str] = (),
             order: Sequence[str] = ("batch_id",)) -> tuple[DataFrame, DataFrame | None, int | None]:
    """Upsert the log batches not yet folded into ``table``.

    ``table`` keeps, per ``keys``, the greatest row by ``order`` (by default
    that of the latest batch), partitioned by ``partition_col``; only partitions touched by new batches
    are rewritten. Returns the table, the distinct touched partition values, held as local rows
    (None if nothing was new), and the last new batch id. Call ``mark_folded``
    after the ``derived`` tables are updated; folding a batch twice changes
    nothing, so a stop in between is harmless. A log without rows gives an
    empty table.
    """
    folded = folded_through(spark, table, log_dir, derived)
    new = read_log(spark, log_dir, schema).where(F.col("batch_id") > folded)
    # One pass over the new batches finds both the last of them and the partitions they touch.
    seen = held(new.groupBy(partition_col).agg(F.max("batch_id").alias("last")))
    last = seen.agg(F.max("last")).first()[0]
    if last is None and spark.catalog.tableExists(table):
        return spark.table(table), None, None
    rows = new if "batch_id" in order else new.drop("batch_id")
    merged = upsert_latest(rows, table, keys, list(order), partition_col, MADE_BY_STREAM, seen.select(partition_col))
    return merged, seen.select(partition_col), folded if last is None else last


def mark_folded(spark: SparkSession, table: str, log_dir: str, last: int) -> None:
    set_table_property(spark, table, _folded_key(log_dir), str(last))


def update_partitions(result: DataFrame, table: str, partition_col: str, touched: DataFrame | None = None) -> None:
    """Create ``table`` from ``result``, or replace the partitions it has rows for.

    With ``touched`` (the partition values that were recomputed), partitions
    left without rows are dropped as well.
    """
    if result.sparkSession.catalog.tableExists(table):
        replace_partitions(result, table, touched)
    else:
        save_table(result, table, partition_by=[partition_col], properties=MADE_BY_STREAM)
