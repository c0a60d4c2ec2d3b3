"""Count tokens per section of a document, from one encoding of the whole text.

Encoding sections one by one would cut tokens at their borders. Here the whole
text is encoded once, each token's character span is found from its bytes, and
the spans are joined with the sections' intervals. A token that crosses a
border counts for the section that holds its first character other than a
blank; a token of blanks alone counts for the section of its first character.
So every token counts once, and the counts of sections that cover the text add
up to its number of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.bpe import Vocabulary, load_vocabulary, shared, worker_vocabulary


def token_starts(text: str, ids: np.ndarray, lengths: np.ndarray, blanks: np.ndarray) -> np.ndarray:
    """The character that decides where each token belongs.

    ``lengths`` and ``blanks`` give the bytes of each vocabulary token and how
    many spaces it begins with (none if it has nothing else).
    """
    data = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    sizes = lengths[ids]
    return character[np.cumsum(sizes) - sizes + blanks[ids]]


def count_in_sections(starts: np.ndarray, sections: np.ndarray) -> np.ndarray:
    """Tokens whose deciding character lies in each ``[start, end)`` row of ``sections``."""
    ordered = np.sort(starts)
    begin, end = sections[:, 0], np.maximum(sections[:, 0], sections[:, 1])
    return np.searchsorted(ordered, end) - np.searchsorted(ordered, begin)


def section_tokens(text: Column, sections: Column, vocabulary: Vocabulary) -> Column:
    """Number of tokens in each section, an array as long as ``sections``.

    ``sections`` is an array of ``struct<start int, end int>`` in characters
    from 0, ``end`` excluded. Sections may overlap, lie apart, or reach beyond
    the text. Null texts have no tokens; null sections give null.
    """
    known = shared(vocabulary)

    @F.arrow_udf("array<int>")
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        vocabulary = worker_vocabulary(known)
        encoder, tokens = vocabulary.encoder, vocabulary.tokens
        lengths = np.array([len(t) for t in tokens])
        blanks = np.array([len(t) - len(t.lstrip(b" ")) if t.strip(b" ") else 0 for t in tokens])
        for texts, spans in batches:
            plain = [t.as_py() or "" for t in texts]
            out = []
            for text, ids, span in zip(plain, encoder.encode(plain), spans, strict=True):
                if not span.is_valid:
                    out.append(None)
                    continue
                items = span.values.flatten()
                bounds = np.stack([items[i].to_numpy(zero_copy_only=False) for i in (0, 1)], axis=1)
                out.append(count_in_sections(token_starts(text, ids, lengths, blanks), bounds))
            yield pa.array(out, pa.list_(pa.int32()))

    return run(text, sections)


def line_sections(text: Column) -> Column:
    """The lines of a text as sections; each holds the line feed that ends it. Null for null."""
    @F.arrow_udf("array<struct<start: int, end: int>>")
    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            ends = [0] if value.is_valid else None
            for line in value.as_py().split("\n") if value.is_valid else ():
                ends.append(ends[-1] + len(line) + 1)
            rows.append(ends and [{"start": a, "end": b} for a, b in pairwise(ends)])
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

    return run(text)


def section_token_counts(docs: DataFrame, vocabulary: Vocabulary, sections: Column, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """A row per document and section: id, ``section`` from 0, ``start``, ``end`` and ``n_tokens``."""
    spans = docs.select(id_col, text_col, sections.alias("sections"))
    counted = spans.select(id_col, "sections", section_tokens(F.col(text_col), F.col("sections"), vocabulary).alias("counts"))
    return (counted.select(id_col, F.posexplode(F.arrays_zip("sections", "counts")).alias("section", "item"))
            .select(id_col, "section", "item.sections.start", "item.sections.end", F.col("item.counts").alias("n_tokens")))


def tokens_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return section_token_counts(docs, load_vocabulary(), line_sections(F.col("text")))
