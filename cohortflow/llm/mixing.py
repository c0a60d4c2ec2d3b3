"""Mix sources to target weights by Poisson replication.

Every document is repeated a random number of times whose mean is its source's
repetition rate. The number comes from a hash of the document, so a run can be
repeated, and documents are decided independently of each other.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.frames import free_name, saved

# A Poisson count of a larger mean is the sum of several counts of at most this mean.
MAX_MEAN = 8.0
_TERMS = 64
# Copies that one row makes; a document with more is first spread over several rows.
MAX_COPIES = 1_000


def _uniform(*columns: Column | str) -> Column:
    """A number in [0, 1) from a hash."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def poisson_steps(mean: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... for a Poisson count of at most ``MAX_MEAN``."""
    start = F.struct(F.exp(-mean).alias("term"), F.array(F.exp(-mean)).alias("sums"))

    def step(state: Column, k: Column) -> Column:
        term = state["term"] * mean / k
        return F.struct(term.alias("term"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + term)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_TERMS)), start, step, lambda state: state["sums"])


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, source_col: str = "source",
                 size: Column | None = None, smoothing: float = 0.5) -> DataFrame:
    """Repetition rate of each source: the share it should have over the share it has.

    ``weights`` are relative; a source missing in them gets none. Without
    ``weights`` a source weighs its size to the power of ``smoothing``: 1 keeps
    the shares as they are, 0 makes them equal. ``size`` measures a document,
    by default as one. The mixture is as large as the input on average.
    """
    measure = F.lit(1) if size is None else size
    sizes = saved(docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(measure).cast("double").alias("size"))
                  .where("size > 0"), "source-sizes")
    if weights is None:
        weight = F.pow("size", F.lit(smoothing))
    else:
        listed = F.create_map(*[F.lit(x) for item in {"": 0.0, **weights}.items() for x in item])
        weight = F.coalesce(F.element_at(listed, F.coalesce("source", F.lit(""))), F.lit(0.0)).cast("double")
    weighed = sizes.select("source", "size", weight.alias("weight"))
    total, wanted = weighed.agg(F.sum("size"), F.sum("weight")).first()
    return weighed.select("source", (F.col("weight") * F.lit(total) / F.lit(wanted or 1.0) / F.col("size")).alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", size: Column | None = None,
                smoothing: float = 0.5, seed: int = 0) -> DataFrame:
    """``docs`` repeated to the target weights and shuffled over all partitions, columns unchanged.

    See ``source_rates`` for the weights. Documents without a source form a
    source of their own. Rows that repeat an id and its text are repeated
    equally often. An empty table stays empty.
    """
    source, rate, parts, steps, key, place = (free_name(docs, name) for name in (
        "mix_source", "mix_rate", "mix_parts", "mix_steps", "mix_key", "mix_place"))
    rates = (source_rates(docs, weights, source_col, size, smoothing).toDF(source, rate)
             .withColumn(parts, F.greatest(F.ceil(F.col(rate) / MAX_MEAN), F.lit(1)).cast("int"))
             .withColumn(steps, poisson_steps(F.col(rate) / F.col(parts))))

    def draw(count: Column, part: Column) -> Column:
        u = _uniform(F.col(key), F.lit(seed), part)
        return count + F.size(F.filter(steps, lambda step: step <= u))

    count = F.aggregate(F.sequence(F.lit(1), F.col(parts)), F.lit(0), draw)
    drawn = (docs.withColumn(key, F.xxhash64(id_col, text_col))
             .join(rates, F.col(source_col).eqNullSafe(F.col(source)))
             .withColumn(place, count).where(F.col(place) > 0).drop(source, rate, parts, steps))
    # Documents with very many copies, those of tiny sources, are dealt over all tasks before they are copied.
    many = (drawn.where(F.col(place) > MAX_COPIES)
            .withColumn(parts, F.explode(F.sequence(F.lit(0), F.col(place) - 1, F.lit(MAX_COPIES))))
            .repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), key, parts)
            .withColumn(place, F.explode(F.sequence(F.col(parts) + 1, F.least(F.col(parts) + MAX_COPIES, place)))).drop(parts))
    few = drawn.where(F.col(place) <= MAX_COPIES).withColumn(place, F.explode(F.sequence(F.lit(1), place)))
    return (few.unionByName(many).withColumn(place, F.xxhash64(key, F.lit(seed), place))
            .repartition(place).sortWithinPartitions(place).select(*[F.col(f"`{c}`") for c in docs.columns]))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, mixed so that a source weighs the square root of its size."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
