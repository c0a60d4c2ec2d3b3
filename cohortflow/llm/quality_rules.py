"""Quality rules for documents: length, repetition and tokeniser fertility.

A public vocabulary was fitted to ordinary text, so it shows what a text is
made of: prose needs few tokens for its characters, rarely falls back to
single bytes, and spreads its tokens widely. Symbol noise, shouted words,
tables of loose words and loops fall outside the band of their language or script.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.bpe import Vocabulary, load_vocabulary, shared, worker_vocabulary
from cohortflow.llm.words import SPACE, Block, blocks, shingles

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class Band:
    """What a text of one language may measure.

    ``min_chars_per_token`` and ``max_chars_per_token`` bound its fertility,
    ``max_fallback_share`` the tokens that hold only part of a character, and
    ``min_entropy`` its token entropy in bits (of order two: minus the binary
    logarithm of the chance that two tokens drawn from the text are equal).
    """

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_entropy: float


# Set below what labelled good documents of each language measure.
BANDS = {
    "en": Band(2.2, 8.0, 0.05, 4.9),
    "de": Band(2.2, 8.0, 0.08, 4.9),
    "es": Band(2.1, 8.0, 0.08, 4.9),
    "fr": Band(1.95, 8.0, 0.08, 4.95),
}
# Where the language is unknown or not listed, the script that most letters belong to decides: its bytes
# in UTF-8 that begin a letter, and a band well below what ordinary prose in it measures.
SCRIPT_BANDS = {
    "Latin": ((range(0x41, 0x5B), range(0x61, 0x7B), range(0xC3, 0xCA)), Band(1.95, 8.0, 0.08, 4.9)),
    "Greek": ((range(0xCE, 0xD0),), Band(1.2, 8.0, 0.15, 4.5)),
    "Cyrillic": ((range(0xD0, 0xD5),), Band(1.7, 8.0, 0.08, 4.5)),
    "Arabic": ((range(0xD8, 0xDC),), Band(1.1, 8.0, 0.15, 4.5)),
    "Indic": ((range(0xE0, 0xE1),), Band(0.4, 6.0, 0.85, 3.3)),
    "Chinese and Japanese": ((range(0xE3, 0xEA),), Band(0.6, 6.0, 0.5, 4.5)),
    "Korean": ((range(0xEA, 0xEE),), Band(1.0, 6.0, 0.25, 4.5)),
}
OTHER_SCRIPTS = Band(0.3, 12.0, 0.9, 4.0)

FIELDS = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
          "n_repeat_words": pa.int64(), "chars_per_token": pa.float64(), "fallback_share": pa.float64(),
          "token_entropy": pa.float64(), "base_failed": pa.bool_(), "kept": pa.bool_()}
_TYPE = ", ".join(f"{name}: {dict(int64='bigint', double='double', bool='boolean')[str(kind)]}"
                  for name, kind in FIELDS.items())

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True
_STARTS_CHAR = (np.arange(256) & 0xC0) != 0x80


def repeated_words(hashes: np.ndarray, window: int = REPEAT_WINDOW) -> int:
    """Words lying in a window of words that occurs at least twice in the text."""
    if len(hashes) <= window:
        return 0
    _, which, counts = np.unique(shingles(hashes, window), return_inverse=True, return_counts=True)
    again = counts[which] > 1
    covered = np.zeros(len(hashes), bool)
    for j in range(window):
        covered[j:j + len(again)] |= again
    return int(covered.sum())


def base_counts(block: Block) -> Iterator[tuple[int, int, int, int, int]]:
    """Words, characters in words, symbols, repeated lines and repeated words of each text."""
    starts, ends, first = block.words()
    hashes = block.hashes(starts, ends)
    data, bounds = block.data, block.bounds
    before = [np.concatenate(([0], np.cumsum(flags))) for flags in (_STARTS_CHAR[data] & ~SPACE[data], _SYMBOL[data])]
    breaks = np.flatnonzero(data == ord("\n"))
    cuts = np.searchsorted(breaks, bounds)
    for i in range(len(bounds) - 1):
        a, b = bounds[i], bounds[i + 1]
        inner = breaks[cuts[i]:cuts[i + 1]]
        line_starts, line_ends = np.concatenate(([a], inner + 1)), np.concatenate((inner, [b]))
        filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        lines = block.hashes(line_starts[filled], line_ends[filled])
        words = hashes[first[i]:first[i + 1]]
        chars, symbols = (int(sums[b] - sums[a]) for sums in before)
        yield len(words), chars, symbols, len(lines) - len(np.unique(lines)), repeated_words(words)


def fertility(ids: np.ndarray, n_chars: int, partial: np.ndarray) -> tuple[float, float, float]:
    """Characters per token, share of tokens that hold part of a character, token entropy in bits."""
    if not len(ids):
        return 0.0, 0.0, 0.0
    shares = np.unique(ids, return_counts=True)[1] / len(ids)
    return n_chars / len(ids), float(partial[ids].mean()), float(-np.log2((shares ** 2).sum())) + 0.0


def script_band(text: str | None) -> Band:
    """The band of a text's main script."""
    counts = np.bincount(np.frombuffer((text or "").encode(), np.uint8), minlength=256)
    letters = [sum(int(counts[part.start:part.stop].sum()) for part in parts) for parts, _ in SCRIPT_BANDS.values()]
    return list(SCRIPT_BANDS.values())[int(np.argmax(letters))][1] if max(letters) else OTHER_SCRIPTS


def _is_partial(token: bytes) -> bool:
    try:
        token.decode()
    except UnicodeDecodeError:
        return True
    return False


def measure(text: Column, lang: Column, vocabulary: Vocabulary) -> Column:
    """A struct of all measures and verdicts of a text (``FIELDS``).

    ``base_failed``: fewer than 50 words, or over half of the words repeated.
    ``kept``: not ``base_failed``, and within the band of its language, or of
    its main script if the language is null or not listed. A null text counts
    as empty.
    """
    broadcast = shared(vocabulary)

    @F.arrow_udf(f"struct<{_TYPE}>")
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known = worker_vocabulary(broadcast)
        encoder, partial = known.encoder, np.array([_is_partial(t) for t in known.tokens])
        for texts, langs in batches:
            counts = (c for _, block in blocks(texts) for c in base_counts(block))
            lengths = pc.fill_null(pc.utf8_length(texts), 0).to_pylist()
            encoded = encoder.encode(t.as_py() or "" for t in texts)
            rows = []
            for text, ids, count, length, lang in zip(texts, encoded, counts, lengths, langs.to_pylist(), strict=True):
                n_words, repeats = count[0], count[4]
                measured = fertility(ids, length, partial)
                band = BANDS.get(lang) or script_band(text.as_py())
                failed = n_words < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * n_words
                rows.append((*count, *measured, failed, not failed and within(band, *measured)))
            columns = list(zip(*rows, strict=True)) or [()] * len(FIELDS)
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, FIELDS.values(), strict=True)],
                                             names=list(FIELDS))

    return run(text, lang)


def within(band: Band, chars_per_token: float, fallback_share: float, entropy: float) -> bool:
    return (band.min_chars_per_token <= chars_per_token <= band.max_chars_per_token
            and fallback_share <= band.max_fallback_share and entropy >= band.min_entropy)


def keep_good(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that pass all rules, with their columns unchanged."""
    return docs.where(measure(F.col(text_col), F.col(lang_col), vocabulary)["kept"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdicts of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return docs.select("doc_id", measure(F.col("text"), F.col("lang"), load_vocabulary()).alias("q")).select(
        "doc_id", "q.n_words", "q.word_chars", "q.n_symbols", "q.n_dup_lines", "q.n_repeat_words", "q.base_failed",
        "q.kept", "q.chars_per_token", "q.fallback_share", "q.token_entropy")
