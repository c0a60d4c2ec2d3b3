"""Link documents whose word shingles overlap, by a prefix-filtered Jaccard join.

Sets of shingles are put in one global order, rare shingles first. Two sets
that are similar enough must share a shingle within a short prefix of that
order, so only prefixes are joined. Filters on length, position and the suffix,
what is left of both sets behind the shingle, then drop most pairs before a
pair's whole sets are compared, once.

Copies are collapsed first: equal sets form one class. Sets with too many
shingles of their own cannot have a partner and leave early. Within a hot
shingle, all sets are first compared with one central set; afterwards only
sets that lie in different components still form pairs. So no link between
components is lost, and large groups of near copies don't form all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.components import components
from cohortflow.llm.frames import free_name, saved
from cohortflow.llm.words import blocks, mix, shingles

# Sets are first searched for shingles of their own in a part of the hash range:
# the share in which similar sets may differ, and this much more.
SCREEN_MARGIN = 0.12
# Parts of the hash range whose sizes outline a set.
_PARTS = 32
# Parts by which suffixes are compared; their sizes share one number, so larger sets skip that filter.
_SUFFIX_PARTS = 4
_SUFFIX_BITS = 15


def _needed(total: Column, percent: int) -> Column:
    """Smallest overlap of two sets with ``total`` elements together that makes them similar enough."""
    return F.ceil(percent * total / F.lit(100 + percent) - 1e-9)


def _prefix(n: Column, percent: int) -> Column:
    """How many of its first elements a set of ``n`` must show to meet every similar set."""
    return n - F.floor((percent * n + 99) / 100) + 1


def shingle_sets(docs: DataFrame, id_col: str, text_col: str, words: int, keep: float = 1.0) -> DataFrame:
    """(``id``, ``n``, ``key``, ``outline``, ``shingles``) of every text.

    ``n`` is the size of the set, ``key`` a hash of it (null for an empty one),
    ``outline`` the number of elements in each part of the hash range, and
    ``shingles`` the hashes in the lowest ``keep`` of that range.
    Letters A to Z are lowered; a text with fewer words than a shingle has is
    one shingle.
    """
    limit = np.uint64(min(int(keep * 2.0 ** 64), 2 ** 64 - 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in blocks(batch.column(1), lower=True):
                starts, ends, first = block.words()
                hashes = block.hashes(starts, ends)
                sets = [np.unique(shingles(hashes[a:b], words)) for a, b in zip(first[:-1], first[1:], strict=True)]
                kept = [s if keep >= 1 else s[:np.searchsorted(s, limit)] for s in sets]
                bounds = np.concatenate(([0], np.cumsum([len(s) for s in kept]))).astype(np.int32)
                outlines = [np.bincount((s >> np.uint64(59)).astype(np.int64), minlength=_PARTS) for s in sets]
                keys = [int(np.bitwise_xor.reduce(mix(s)).view(np.int64)) if len(s) else None for s in sets]
                values = np.concatenate(kept).view(np.int64) if kept else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(keys, pa.int64()), pa.array(outlines, pa.list_(pa.int32())),
                     pa.ListArray.from_arrays(bounds, values)],
                    names=["id", "n", "key", "outline", "shingles"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"id {kind}, n bigint, key bigint, outline array<int>, shingles array<bigint>")


def _candidates(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Whole sets of all classes that may have a partner.

    A set that alone owns as many shingles as a prefix is long shares too
    little with any other, and part of the hash range is enough to see it.
    """
    part = shingle_sets(docs, "row", "text", words, 1 - percent / 100 + SCREEN_MARGIN)
    filled = sets.where("key is not null")
    own = (part.select("key", F.explode("shingles").alias("shingle"))
           .groupBy("shingle").agg(F.min("key").alias("key"), F.max("key").alias("other"))
           .where("key = other").groupBy("key").agg(F.count("*").alias("own")))
    chosen = (filled.groupBy("key", "n").agg(F.min("id.doc").alias("doc")).join(own, "key", "left")
              .where(F.coalesce("own", F.lit(0)) < _prefix(F.col("n"), percent)).select("key", "doc"))
    texts = docs.select("row.doc", "text").join(chosen, "doc").dropDuplicates(["doc"])
    return shingle_sets(texts, "key", "text", words).drop("id")


def _suffix(items: Column) -> Column:
    """How many of ``items`` lie in each part, one number with ``_SUFFIX_BITS`` bits a part; 0 for large sets."""
    def one(item: Column) -> Column:
        return F.pow(F.lit(2.0), _SUFFIX_BITS * F.pmod(item["shingle"], F.lit(_SUFFIX_PARTS))).cast("long")

    return F.when(F.col("n") < 1 << _SUFFIX_BITS, F.aggregate(
        items, F.lit(0).cast("long"), lambda total, item: total + one(item))).otherwise(0)


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """A row for each shared shingle in a set's prefix, with its position ``at`` and the ``suffix`` behind it.

    Shingles of a single set come first in the order but meet nothing, so only
    their number (``own``) counts.
    """
    split = sets.select("key", "n", F.explode("shingles").alias("shingle"))
    counts = split.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    prefix = _prefix(F.col("n"), percent)
    ordered = (split.join(counts, "shingle").groupBy("key", "n")
               .agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("shared"))
               .withColumn("own", F.col("n") - F.size("shared")).where(F.col("own") < prefix))
    length = (prefix - F.col("own")).cast("int")
    ordered = ordered.select("key", "n", "own", F.slice("shared", 1, length).alias("first"), _suffix(
        F.slice("shared", F.least(length, F.size("shared")) + 1, F.size("shared"))).alias("behind"))
    items = F.transform("first", lambda item, i: F.struct(
        (F.col("own") + i).alias("at"), item["shingle"].alias("shingle"),
        (F.col("behind") + _suffix(F.slice("first", i + 2, F.size("first")))).alias("suffix")))
    return ordered.select("key", "n", "own", F.inline(items))


def _may_overlap(needed: Column) -> Column:
    """Whether two sets ``a`` and ``b`` that meet in a shingle can share ``needed`` ones.

    Before it they share no more than the shorter of both has there, and
    behind it no more than the smaller of both in each part of the suffix.
    """
    def part(side: str, i: int) -> Column:
        return F.shiftright(f"{side}.suffix", _SUFFIX_BITS * i).bitwiseAND(F.lit((1 << _SUFFIX_BITS) - 1))

    shared = F.least(F.col("a.at") - F.col("a.own"), F.col("b.at") - F.col("b.own")) + 1
    for i in range(_SUFFIX_PARTS):
        shared = shared + F.least(part("a", i), part("b", i))
    return (F.greatest("a.n", "b.n") >= 1 << _SUFFIX_BITS) | (shared >= needed)


def _pairs(left: DataFrame, right: DataFrame, percent: int, apart: Column) -> DataFrame:
    """Pairs of sets meeting in a shingle that pass the filters on length, position and suffix, once each."""
    a, b = left.alias("a"), right.alias("b")
    needed = _needed(F.col("a.n") + F.col("b.n"), percent)
    met = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & apart
                 & (100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n"))
                 & (F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at")) >= needed) & _may_overlap(needed))
    return met.select(F.least("a.key", "b.key").alias("a"), F.greatest("a.key", "b.key").alias("b")).distinct()


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that are similar enough: outlines are compared first, then whole sets."""
    both = (pairs.join(sets.select(F.col("key").alias("b"), F.struct("n", "outline", "shingles").alias("y")), "b")
            .join(sets.select(F.col("key").alias("a"), F.struct("n", "outline", "shingles").alias("x")), "a"))
    total = F.col("x.n") + F.col("y.n")
    needed = _needed(total, percent)
    differ = F.aggregate(F.zip_with("x.outline", "y.outline", lambda p, q: F.abs(p - q)), F.lit(0), lambda s, d: s + d)
    return both.where(differ <= total - 2 * needed).where(
        F.size(F.array_intersect("x.shingles", "y.shingles")) >= needed).select("a", "b")


def _linked_classes(sets: DataFrame, percent: int) -> DataFrame:
    """Components (``node``, ``root``) of all classes that have a link."""
    prefixes = saved(_prefixes(sets, percent), "prefixes")
    central = prefixes.groupBy("shingle").agg(
        F.min(F.struct((F.col("own") / F.col("n")).alias("share"), "key", "n", "own", "at", "suffix")).alias("c"))
    central = central.select("shingle", "c.*").drop("share")
    links = saved(_links(_pairs(prefixes, central, percent, F.col("a.key") != F.col("b.key")), sets, percent), "links")
    found = components(links)

    placed = saved(prefixes.join(found.toDF("key", "root"), "key", "left")
                   .withColumn("root", F.coalesce("root", "key")), "prefixes")
    main = (placed.groupBy("shingle", "root").agg(F.count("*").alias("sets"))
            .groupBy("shingle").agg(F.max(F.struct("sets", "root")).alias("main")).select("shingle", "main.root"))
    others = placed.join(main.withColumnRenamed("root", "main"), "shingle").where("root <> main").drop("main")
    rest = _links(_pairs(others, placed, percent, F.col("a.root") != F.col("b.root")), sets, percent)
    rest = saved(rest, "links")
    return found if rest.isEmpty() else components(links.union(rest))


def _with_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``row``, by which rows are told apart and ordered, and ``text``: rows without an id come last."""
    return docs.select(F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"),
                                F.xxhash64(id_col, text_col).alias("doc")).alias("row"), F.col(text_col).alias("text"))


def _components(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``id`` (the row), ``n`` and ``component`` (its first row) of every row; no component for sets without shingles."""
    sets = saved(shingle_sets(docs, "row", "text", words, 0).select("id", "n", "key"), "shingle-sets")
    candidates = saved(_candidates(docs, sets, words, percent), "candidates")
    roots = _linked_classes(candidates, percent).toDF("key", "root")
    classes = sets.where("key is not null").groupBy("key").agg(F.min("id").alias("first"))
    linked = roots.join(classes, "key")
    names = linked.groupBy("root").agg(F.min("first").alias("component"))
    named = (classes.join(linked.select("key", "root").join(names, "root").select("key", "component"), "key", "left")
             .select("key", F.coalesce("component", "first").alias("component")))
    return sets.join(named, "key", "left").select("id", "n", "component")


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                       percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles``, and ``component_id``.

    Two documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` hundredths; ``component_id`` is
    the smallest id reachable over links. Texts without words, null ones
    included, are linked with nothing. A row without an id links others but
    gives no component its name. Rows that repeat an id stand for themselves.
    """
    found = _components(_with_rows(docs, id_col, text_col), words, percent)
    return found.select(F.col("id.id").alias(id_col), F.col("n").alias("n_shingles"),
                        F.coalesce("component.id", "id.id").alias("component_id"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                     percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of linked documents, the one with the smallest id.

    Columns stay as they are. What makes a copy is the text: different texts
    under one id both stay, and so do texts without an id unless they are
    linked to another. Rows without words are copies of nothing and all stay.
    """
    doc, lone = free_name(docs, "doc_key"), free_name(docs, "lone_row")
    found = _components(_with_rows(docs, id_col, text_col), words, percent)
    kept = (found.where("component is null or id = component")
            .select(F.col("id.doc").alias(doc), F.col("component").isNull().alias(lone)).distinct())
    # One of equal rows stays, but of those without words all do.
    number = F.when(F.col(lone), F.monotonically_increasing_id()).otherwise(-1)
    return (docs.withColumn(doc, F.xxhash64(id_col, text_col)).join(kept, doc).withColumn(lone, number)
            .dropDuplicates([doc, lone]).drop(doc, lone))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to nine tenths or more."""
    return jaccard_components(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, percent=90)
