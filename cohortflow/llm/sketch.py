"""Fingerprints of documents that estimate overlap at any difference in length.

A sketch keeps every shingle hash below a fixed fraction of the hash range, so
it grows with the text, sketches of parts add up to the sketch of the whole,
and a short text can be found inside a long one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.frames import free_name

SHINGLE_WORDS = 5
FRACTION = 1 / 4


def _limit(fraction: float) -> int:
    return min(-(1 << 63) + int(fraction * 2.0 ** 64), (1 << 63) - 1)


def with_sketch(docs: DataFrame, text_col: str = "text", sketch_col: str = "sketch", fraction: float = FRACTION,
                shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the sketch of each whole text, an array of hashes in ascending order.

    Words lie between blanks (space, tab, line feed, vertical tab, form feed,
    carriage return). A text shorter than a shingle is one shingle. A text with
    no hash below the limit keeps its smallest one, so that short texts stay
    comparable; texts without words, null ones included, have an empty sketch.
    Equal texts have equal sketches. A column named ``sketch_col`` is replaced.
    """
    words, hashes, low = (free_name(docs, name) for name in ("sketch_words", "sketch_hashes", "sketch_low"))
    last = F.greatest(F.size(words) - shingle_words, F.lit(0))
    return (docs
            .withColumn(words, F.filter(F.split(F.coalesce(text_col, F.lit("")), "[ \\t-\\r]+"), lambda w: w != ""))
            .withColumn(hashes, F.transform(words, lambda _, i: F.when(
                i <= last, F.xxhash64(F.slice(words, i + 1, F.lit(shingle_words))))))
            .withColumn(low, F.filter(hashes, lambda h: h < _limit(fraction)))
            .withColumn(sketch_col, F.when(F.size(low) > 0, F.sort_array(F.array_distinct(low)))
                        .when(F.size(words) > 0, F.array(F.array_min(hashes)))
                        .otherwise(F.array().cast("array<bigint>")))
            .drop(words, hashes, low))


def likeness(a: str, b: str) -> Column:
    """Estimated share of common shingles among all shingles of two texts; 1 if neither has words."""
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(
        F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b)))


def containment(a: str, b: str) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 if the first has no words."""
    return F.when(F.size(a) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def as_text(sketch: Column | str) -> Column:
    """A sketch in one string: hexadecimal hashes joined by commas."""
    return F.lower(F.array_join(F.transform(sketch, F.hex), ","))


def merge(a: Column | str, b: Column | str, fraction: float = FRACTION) -> Column:
    """Sketch of two texts together."""
    both = F.sort_array(F.array_union(a, b))
    low = F.filter(both, lambda h: h < _limit(fraction))
    return F.when(F.size(low) > 0, low).otherwise(F.slice(both, 1, 1))
